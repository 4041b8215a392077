"""SQL fragments shared by several queries. DuckDB list indexes are 1-based."""

_PADDING_PATTERN = r"[\x00-\x20]*"
_NUMBER_PATTERN = r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"


def extract_field(position: int, separator: str = "','") -> str:
    """Return SQL for the field of ``line`` at a 0-based position (null if missing)."""
    return f"string_split(line, {separator})[{position + 1}]"


def to_double(expr: str) -> str:
    """Return SQL that parses a string as a double (null if invalid)."""
    return f"""CASE WHEN regexp_full_match({expr}, '{_PADDING_PATTERN}{_NUMBER_PATTERN}{_PADDING_PATTERN}')
        THEN TRY_CAST(regexp_extract({expr}, '{_NUMBER_PATTERN}') AS DOUBLE) END"""


def to_integer(expr: str, data_type: str = "INTEGER") -> str:
    """Return SQL that parses a string as an integer (null if invalid)."""
    return f"""CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+')
        THEN TRY_CAST({expr} AS {data_type}) END"""


def tokenize(expr: str) -> str:
    """Return SQL that splits a string on whitespace into a list of tokens."""
    return rf"regexp_extract_all(coalesce({expr}, ''), '[^ \t\r\n\f]+')"


def to_iso_date(expr: str) -> str:
    """Return SQL that parses a strict ``yyyy-MM-dd`` string as a date (null if invalid)."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {expr} >= '0001' THEN TRY_CAST({expr} AS DATE) END"""


def trunc_to_month(expr: str) -> str:
    """Return SQL that truncates a date or timestamp to the first day of its month."""
    return f"date_trunc('month', {expr})::DATE"


def binomial(n: str, k: str) -> str:
    """Return SQL for the binomial coefficient ``n`` choose ``k``, as a double."""
    return f"exp(lgamma({n} + 1) - lgamma({k} + 1) - lgamma({n} - ({k}) + 1))"


def sum_in_cents(expr: str) -> str:
    """Return SQL for the exact sum of values below 1e15 in magnitude, each rounded to cents."""
    return f"""sum(CASE WHEN isfinite({expr}) AND abs({expr}) < 1e15
        THEN round({expr}::VARCHAR::DECIMAL(38, 22), 2) END)::VARCHAR::DOUBLE"""


TAB = "chr(9)"
NET_EARNINGS_EXPR = "earnings - price * (distance / 21.3)"
TOTALS_EXPR = "sum(distance) AS distance, sum(earnings) AS earnings"

CALENDAR_DATE_EXPR = r"""CASE
    WHEN regexp_full_match(day_key, ' *(0000-|\d+/\d+/0000).*') THEN NULL
    WHEN regexp_full_match(day_key, ' *(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})( .*)?')
    THEN try_strptime(regexp_extract(day_key, '[^ ]+'), ['%Y-%m-%d', '%m/%d/%Y'])::DATE END"""

TRIP_ROWS = f"""(
    FROM (SELECT *, {extract_field(1)} AS day_key, {to_double(extract_field(6))} AS distance,
                 {to_double(extract_field(7))} AS earnings FROM trip_lines)
    WHERE distance IS NOT NULL AND earnings IS NOT NULL)"""

FUEL_ROWS = f"""(
    FROM (SELECT *, {extract_field(0)} AS day_key, {to_double(extract_field(4))} AS price FROM fuel_lines)
    WHERE price IS NOT NULL)"""

SAVED_TOTAL_ROWS = f"""(
    FROM (SELECT *, {extract_field(0)} AS day_key, {to_double(extract_field(1))} AS distance,
                 {to_double(extract_field(2))} AS earnings FROM archive_total_lines)
    WHERE distance IS NOT NULL AND earnings IS NOT NULL)"""

LATEST_SAVED_TOTALS = f"""(
    FROM {SAVED_TOTAL_ROWS}
    QUALIFY row_number() OVER (PARTITION BY file_name, day_key ORDER BY line_id DESC) = 1)"""

SAVED_COUNT_ROWS = f"""(
    FROM (SELECT file_name, {to_integer(extract_field(0, TAB))} AS number,
                 {to_integer(extract_field(1, TAB), "BIGINT")} AS freq FROM archive_count_lines)
    WHERE number IS NOT NULL AND freq IS NOT NULL)"""

DAILY_TOTALS = f"(SELECT day_key, count(*) AS trip_count, {TOTALS_EXPR} FROM {TRIP_ROWS} GROUP BY ALL)"

DAILY_PRICES = (
    f"(SELECT day_key, arg_max(price, line_id) AS price FROM {FUEL_ROWS} GROUP BY ALL)"
)

FINITE_DATE_PRICES = f"""(
    SELECT {to_iso_date("day_key")} AS price_day, arg_max(price, line_id) AS price
    FROM {FUEL_ROWS} WHERE isfinite(price) GROUP BY ALL HAVING price_day IS NOT NULL)"""

TOKEN_ROWS = f"(SELECT arrived_at, unnest({tokenize(extract_field(1))}) AS token FROM draw_lines)"

TOKEN_COUNTS = f"(SELECT token, count(*) AS freq FROM {TOKEN_ROWS} GROUP BY ALL)"

NUMBER_COUNTS = f"""(
    FROM (SELECT *, {to_integer("token")} AS number FROM {TOKEN_COUNTS}) WHERE number IS NOT NULL)"""

DISTINCT_TRIPS = "(SELECT DISTINCT *, dropoff_at::DATE AS trip_day FROM trips)"

VALID_TRIPS = f"""(
    FROM {DISTINCT_TRIPS}
    WHERE dropoff_at IS NOT NULL AND isfinite(distance) AND isfinite(earnings))"""

LATEST_CORRECTIONS = """(
    SELECT *, dropoff_at::DATE AS trip_day FROM trip_corrections
    WHERE trip_id IS NOT NULL AND change_kind IN ('put', 'void')
    QUALIFY row_number() OVER (
        PARTITION BY trip_id ORDER BY issued_at DESC, correction_id DESC) = 1)"""

STATION_PRICES = """(
    SELECT station_id, business_day, arg_max(price, quote_id) AS price FROM fuel_quotes
    WHERE station_id IS NOT NULL AND business_day IS NOT NULL AND isfinite(price) GROUP BY ALL)"""

VALID_DRAWS = f"""(
    FROM (SELECT *, list_sort([{to_integer("t")} FOR t IN {tokenize("numbers")}]) AS picks
          FROM (SELECT DISTINCT * FROM draws) JOIN games USING (game_id))
    WHERE len(picks) = pick_count AND pick_count > 0
      AND len(list_distinct([p FOR p IN picks IF p BETWEEN 1 AND max_number])) = pick_count)"""
