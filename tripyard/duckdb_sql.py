"""SQL fragments for the DuckDB reference queries that accompany each package's jobs.

The reference queries define each job's expected output in plain SQL and are not built to scale.
Tests compare job results against them. They read input tables through views of the same name.
"""


def finite_or_null(column: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def to_decimal(amount: str) -> str:
    """Return SQL that casts an amount to a decimal, or null if it is not finite."""
    return f"CAST({finite_or_null(amount)} AS DECIMAL(30, 6))"


def money_sum(amount: str) -> str:
    """Return SQL that sums the finite amounts and rounds the total to cents."""
    return f"CAST(round(sum({to_decimal(amount)}), 2) AS DOUBLE)"


def parse_timestamp(text: str) -> str:
    """Return SQL that strictly parses yyyy-MM-dd HH:mm:ss, giving null for invalid input."""
    pattern = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} >= '0001'
        THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"""


def format_decimal(number: str) -> str:
    """Return SQL that formats a double without trailing zeros. It must fit DECIMAL(30, 8)."""
    return rf"regexp_replace(CAST(CAST({finite_or_null(number)} AS DECIMAL(30, 8)) AS TEXT), '\.?0+$', '')"


def json_value(document: str, path: str, value_type: str) -> str:
    """Return SQL that extracts the value at a JSON path, or null on a type mismatch."""
    json_types, sql_type = {
        "string": ("'VARCHAR'", "TEXT"),
        "integer": ("'BIGINT', 'UBIGINT'", "BIGINT"),
        "float": ("'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE"),
        "boolean": ("'BOOLEAN'", "BOOLEAN"),
    }[value_type]
    return f"""CASE WHEN json_type({document}, '{path}') IN ({json_types})
        THEN TRY_CAST(json_extract_string({document}, '{path}') AS {sql_type}) END"""


def json_of_type(text: str, json_type: str) -> str:
    """Return SQL that casts text to JSON, or null if it is malformed or of another type."""
    return f"""CASE WHEN json_valid({text}) THEN
        CASE WHEN json_type({text}) = '{json_type}' THEN CAST({text} AS JSON) END END"""


def split_csv_line(line: str) -> str:
    """Return SQL that splits a CSV line into unquoted fields, with empty fields as null."""
    return f"""[
        nullif(CASE WHEN regexp_full_match(field, '"([^"]|"")*"')
            THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""


# Union of both fleets' trips with standardised column names.
TRIPS_CTE = """trips AS (
    SELECT 'yellow' AS taxi_type, *, tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime
    FROM yellow_trips
    UNION ALL BY NAME
    SELECT 'green' AS taxi_type, *, lpep_pickup_datetime AS pickup_datetime,
        lpep_dropoff_datetime AS dropoff_datetime
    FROM green_trips)"""

DURATION_MINUTES_SQL = "(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60e6"


def sessions(pickups: str, partition_by: str) -> str:
    """Return SQL counting trips by location and session (five-minute gap, per `partition_by`)."""
    return f"""
    SELECT window_start, window_end, pu_location_id, count(*) AS num_trips
    FROM (
        SELECT pu_location_id, min(pickup_datetime) OVER session AS window_start,
            max(pickup_datetime) OVER session + INTERVAL 5 MINUTE AS window_end
        FROM (
            SELECT *, count(opens) OVER (PARTITION BY {partition_by} ORDER BY pickup_datetime) AS number
            FROM (
                SELECT pickup_datetime, pu_location_id,
                    CASE WHEN pickup_datetime > INTERVAL 5 MINUTE + lag(pickup_datetime)
                        OVER (PARTITION BY {partition_by} ORDER BY pickup_datetime) THEN 1 END AS opens
                FROM {pickups}))
        WINDOW session AS (PARTITION BY {partition_by}, number))
    GROUP BY ALL"""
