SELECT * FROM typed_records WHERE load_seq IS NOT NULL
