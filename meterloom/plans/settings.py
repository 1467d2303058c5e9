"""Dates and ranges used by the built-in queries."""

from datetime import date, datetime
from decimal import Decimal

from meterloom.operators.lookback import LookBack
from meterloom.operators.search import Search, SearchType
from meterloom.operators.summary import ReportLayout

AS_OF = date(2012, 3, 1)
REPORT_LOOKBACK = LookBack(AS_OF, count=60, increment=1)
WEEKLY_REPORT_LOOKBACK = LookBack(AS_OF, count=60, increment=7)
WEEKLY_LAYOUT = ReportLayout(date_format="M/d/yyyy")
SINGLE_FILE_LAYOUT = ReportLayout(file_name="Usage.CSV")
REPORTED_AT = datetime(2012, 3, 1, 12)

DAILY_FORECAST_DAYS = 14
INTERVAL_FORECAST_DAYS = 7

EVENING_PEAK = (68, 79)
PEAK_REDUCTION_SHARE = Decimal("0.03")

# Lookback settings to backtest, as (count, increment).
BASELINE_BACKTEST_SETTINGS = ((4, 7), (8, 7), (5, 1), (10, 1))

_DAY = (date(2012, 1, 12), date(2012, 1, 12))
_WEEK = (date(2012, 1, 12), date(2012, 1, 18))

SEARCHES = {
    SearchType.ALL: Search(),
    SearchType.DAY: Search(_DAY),
    SearchType.DATE_RANGE: Search(_WEEK),
    SearchType.DAYPART: Search(_DAY, dayparts=(69, 69)),
    SearchType.DAYPART_RANGE: Search(_DAY, dayparts=EVENING_PEAK),
    SearchType.LOWEST: Search(_DAY, extreme="lowest"),
    SearchType.HIGHEST: Search(_DAY, extreme="highest"),
    SearchType.KWH_RANGE: Search(
        _WEEK, dayparts=EVENING_PEAK, kwh=(Decimal("0.5"), Decimal(2))
    ),
}
