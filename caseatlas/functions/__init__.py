"""Column expressions shared by the jobs; all are Spark built-ins."""

from caseatlas.functions.parsing import (
    lenient_count, strict_count, parse_last_update, pad_county_code, strip_bom, file_date_of_path,
)
from caseatlas.functions.numeric import (
    ratio, per_10k, round_2, trend_band, zero_floor,
)
