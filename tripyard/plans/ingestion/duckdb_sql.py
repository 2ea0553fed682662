"""DuckDB reference queries for the ingestion jobs."""

from tripyard.duckdb_sql import (
    TRIPS_CTE,
    split_csv_line,
    finite_or_null,
    money_sum,
    parse_timestamp,
)

CALENDAR = """calendar AS (
    SELECT taxi_type, file_month, taxi_type || '_tripdata_' || file_month AS stem
    FROM (
        SELECT unnest(['yellow', 'green']) AS taxi_type, printf('2025-%02d', month) AS file_month
        FROM range(1, 13) AS months(month)))"""

DATABASE_FILE_SUMMARY = f"""
    SELECT source_file, count(*) AS row_count,
        count({finite_or_null("passenger_count")}) AS with_passenger_count,
        min(lpep_pickup_datetime) AS first_pickup, max(lpep_pickup_datetime) AS last_pickup,
        {money_sum("total_amount")} AS total_amount
    FROM green_trips GROUP BY source_file"""

LANDED_PARQUET_MONTHS = f"""
    WITH {TRIPS_CTE}, {CALENDAR}
    SELECT calendar.taxi_type, file_month,
        if(count(source_file) > 0, 'landed', 'missing') AS status,
        count(source_file) AS source_rows, count(source_file) AS landed_rows,
        {money_sum("total_amount")} AS landed_amount
    FROM calendar
    LEFT JOIN trips ON trips.taxi_type = calendar.taxi_type AND source_file = stem || '.parquet'
    GROUP BY calendar.taxi_type, file_month"""

LANDED_CSV_MONTHS = f"""
    WITH {CALENDAR}
    SELECT taxi_type, file_month, if(count(header_text) > 0, 'landed', 'missing') AS status,
        count(line_text) AS source_lines, count(line_text) AS landed_lines,
        CAST(coalesce(sum(strlen(line_text)), 0) AS BIGINT) AS landed_bytes
    FROM calendar
    LEFT JOIN csv_headers ON file_name = stem || '.csv'
    LEFT JOIN csv_lines USING (file_name)
    GROUP BY taxi_type, file_month"""

YELLOW_FILE_TOTALS = f"""
    SELECT source_file, count(*) AS row_count, {money_sum("total_amount")} AS total_amount
    FROM yellow_trips GROUP BY source_file"""

REJECTED_CSV_LINES = rf"""
    WITH lines AS (
        SELECT *, {split_csv_line("line_text")} AS fields, {split_csv_line("header_text")} AS names
        FROM csv_lines JOIN csv_headers USING (file_name)),
    cells AS (
        SELECT file_name, line_no, unnest(names) AS name, unnest(fields) AS cell,
            generate_subscripts(fields, 1) AS place
        FROM lines),
    faults AS (
        SELECT file_name, line_no, arg_min(name, place) AS name
        FROM cells
        WHERE cell IS NOT NULL AND NOT CASE
            WHEN name = 'store_and_fwd_flag' THEN true
            WHEN name LIKE '_pep_%_datetime' THEN {parse_timestamp("cell")} IS NOT NULL
            WHEN name IN ('VendorID', 'RatecodeID', 'PULocationID', 'DOLocationID',
                'passenger_count', 'payment_type')
                THEN regexp_full_match(cell, '-?\d+(\.0+)?')
                    AND TRY_CAST(split_part(cell, '.', 1) AS BIGINT) IS NOT NULL
            ELSE regexp_full_match(cell, '-?\d+(\.\d+)?') END
        GROUP BY file_name, line_no)
    SELECT file_name, line_no, line_text,
        CASE WHEN line_text = '' THEN 'empty_line'
            WHEN line_text = header_text THEN 'repeated_header'
            WHEN len(fields) <> len(names) THEN 'field_count'
            WHEN name IS NOT NULL THEN 'bad_value' END AS reason,
        CASE WHEN reason = 'bad_value' THEN name END AS bad_column
    FROM lines LEFT JOIN faults USING (file_name, line_no)
    WHERE reason IS NOT NULL"""
