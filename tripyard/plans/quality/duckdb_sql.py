"""DuckDB reference queries for the data quality audits."""

from tripyard.duckdb_sql import TRIPS_CTE, to_decimal, finite_or_null, format_decimal

GREEN_COLUMN_PROFILE = """
    WITH filled AS (
        UNPIVOT (
            SELECT count(CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' OR CAST(COLUMNS(*) AS TEXT)
                NOT LIKE '%nan' THEN COLUMNS(*) END)
            FROM green_trips)
        ON COLUMNS(*) INTO NAME column_name VALUE non_null_count),
    declared AS (
        SELECT column_name, CAST(row_number() OVER () - 1 AS INT) AS position,
            CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(column_type) END AS data_type
        FROM (DESCRIBE green_trips))
    SELECT declared.*, (SELECT count(*) FROM green_trips) AS row_count, non_null_count
    FROM declared JOIN filled USING (column_name)"""

_VIOLATION_RULES = (
    ("not_null", "vendor_id", "IS NULL"),
    ("not_null", "pickup_datetime", "IS NULL"),
    ("not_null", "dropoff_datetime", "IS NULL"),
    ("non_negative", "fare_amount", "< 0"),
    ("non_negative", "tip_amount", "< 0"),
    ("non_negative", "total_amount", "< 0"),
    ("positive", "trip_distance", "<= 0"),
    ("positive", "passenger_count", "<= 0"),
    ("accepted_values", "store_and_fwd_flag", "NOT IN ('Y', 'N')"),
    (
        "accepted_values",
        "payment_type",
        "IS NOT NULL AND payment_type NOT IN (SELECT payment_type_id FROM payment_lookup)",
    ),
)

RAW_VALUE_CHECK_RESULTS = f"WITH {TRIPS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{fleet}' AS taxi_type, '{check}' AS check_name, '{column}' AS column_name,
        count(*) AS rows_checked, count(*) FILTER ({column} {predicate}) AS violations,
        count(*) FILTER ({column} {predicate}) = 0 AS passed
    FROM trips WHERE trips.taxi_type = '{fleet}'"""
    for fleet in ("yellow", "green")
    for check, column, predicate in _VIOLATION_RULES
)

_TOTAL_CHARGES = " + ".join(
    f"coalesce({to_decimal(charge)}, 0)"
    for charge in """fare_amount extra mta_tax tip_amount tolls_amount improvement_surcharge
        congestion_surcharge""".split()
)

TOTAL_AMOUNT_GAPS = f"""
    SELECT source_file, vendor_id, count(*) AS rows_checked,
        count(*) FILTER (gap <> 0) AS violations,
        CAST(sum(gap) AS DOUBLE) AS net_gap, CAST(max(abs(gap)) AS DOUBLE) AS largest_gap,
        bool_and(gap = 0) AS passed
    FROM (SELECT *, round({to_decimal("total_amount")} - ({_TOTAL_CHARGES}), 2) AS gap FROM yellow_trips)
    WHERE gap IS NOT NULL
    GROUP BY source_file, vendor_id"""

VALIDATION_STATUS_COUNTS = f"""
    WITH {TRIPS_CTE}
    SELECT taxi_type, source_file,
        CASE WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL OR vendor_id IS NULL
                THEN 'missing_key'
            WHEN fare_amount < 0 OR total_amount < 0 OR trip_distance < 0 THEN 'negative_value'
            WHEN dropoff_datetime < pickup_datetime THEN 'ends_before_start'
            WHEN origin.location_id IS NULL OR destination.location_id IS NULL THEN 'unknown_zone'
            ELSE 'clean' END AS verdict,
        count(*) AS row_count
    FROM trips
    LEFT JOIN taxi_zones AS origin ON origin.location_id = pu_location_id
    LEFT JOIN taxi_zones AS destination ON destination.location_id = do_location_id
    GROUP BY ALL"""

_KEY_COLUMNS = {
    "declared": "vendor_id",
    "staging": "vendor_id, nullif(trip_distance, 'NaN')",
    "route": "pu_location_id, do_location_id, nullif(fare_amount, 'NaN')",
}

KEY_UNIQUENESS = f"WITH {TRIPS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{fleet}' AS taxi_type, '{key}' AS key_name,
        CAST(coalesce(sum(copies), 0) AS BIGINT) AS rows_checked, count(*) AS distinct_keys,
        rows_checked - distinct_keys AS violations, coalesce(max(copies), 0) AS largest_group,
        violations = 0 AS passed
    FROM (
        SELECT *, count(*) AS copies
        FROM (
            SELECT pickup_datetime, dropoff_datetime, {columns} FROM trips
            WHERE taxi_type = '{fleet}')
        WHERE COLUMNS(*) IS NOT NULL
        GROUP BY ALL)"""
    for fleet in ("yellow", "green")
    for key, columns in _KEY_COLUMNS.items()
)

FINGERPRINT_COLLISIONS = f"""
    WITH rendered AS (
        SELECT source_file, [coalesce(field, '') FOR field IN [
            CAST(vendor_id AS TEXT), strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'),
            strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), CAST(pu_location_id AS TEXT),
            CAST(do_location_id AS TEXT), {format_decimal("fare_amount")},
            {format_decimal("trip_distance")}]] AS texts
        FROM yellow_trips)
    SELECT md5(array_to_string(texts, '')) AS unique_row_id, count(DISTINCT texts) AS variants,
        count(*) AS row_count, count(DISTINCT source_file) AS file_count
    FROM rendered GROUP BY unique_row_id HAVING variants > 1"""

DUPLICATE_CLUSTERS = f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT row_number() OVER () AS id, tpep_pickup_datetime AS pickup_datetime,
            tpep_dropoff_datetime AS dropoff_datetime, vendor_id, pu_location_id, do_location_id,
            {finite_or_null("trip_distance")} AS distance, {finite_or_null("fare_amount")} AS fare, source_file
        FROM yellow_trips),
    links AS (
        SELECT a.id AS source, b.id AS target
        FROM numbered AS a JOIN numbered AS b USING (pickup_datetime, dropoff_datetime)
        WHERE a.vendor_id = b.vendor_id AND a.distance = b.distance
            OR a.pu_location_id = b.pu_location_id AND a.do_location_id = b.do_location_id
                AND a.fare = b.fare),
    reachable(id, other) AS (
        SELECT source, target FROM links
        UNION SELECT id, target FROM reachable JOIN links ON source = other)
    SELECT pickup_datetime, dropoff_datetime, count(*) AS row_count, min(source_file) AS first_file,
        max(source_file) AS last_file, min(fare) AS min_fare, max(fare) AS max_fare
    FROM numbered JOIN (SELECT id, min(other) AS cluster FROM reachable GROUP BY id) USING (id)
    GROUP BY pickup_datetime, dropoff_datetime, cluster HAVING row_count > 1"""

MONTHS_LATE = rf"""
    WITH {TRIPS_CTE},
    counts AS (
        SELECT taxi_type, source_file,
            CAST(date_diff('month', date_trunc('month', pickup_datetime), try_strptime(
                regexp_extract(source_file, '^(yellow|green)_tripdata_(\d{{4}}-\d\d)\.parquet$', 2),
                '%Y-%m')) AS INT) AS months_late,
            count(*) AS total_trips
        FROM trips GROUP BY ALL)
    SELECT *, total_trips / sum(total_trips) OVER (PARTITION BY taxi_type, source_file) AS share
    FROM counts"""

REFUNDS_AND_CHARGES = f"""
    WITH {TRIPS_CTE}
    SELECT *, greatest(refunds - charges, 0) AS unmatched_refunds
    FROM (
        SELECT taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pu_location_id,
            do_location_id, CAST(abs(total) AS DOUBLE) AS amount,
            count(*) FILTER (total < 0) AS refunds, count(*) FILTER (total > 0) AS charges
        FROM (SELECT *, round({to_decimal("total_amount")}, 2) AS total FROM trips)
        WHERE pickup_datetime IS NOT NULL
        GROUP BY ALL)
    WHERE refunds > 0"""
