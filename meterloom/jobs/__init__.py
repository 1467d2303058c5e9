"""Job entry points that process stored tables and write reports. Each is safe to rerun after any interruption."""
