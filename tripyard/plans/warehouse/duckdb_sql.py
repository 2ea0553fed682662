"""DuckDB reference queries for the warehouse jobs."""

from tripyard.duckdb_sql import TRIPS_CTE, finite_or_null, money_sum


def _staging(condition: str, join_key: str = "payment_type") -> str:
    return f"""staging AS (
        SELECT pickup_datetime, dropoff_datetime, vendor_id, passenger_count, trip_distance,
            fare_amount, payment_type_name AS payment_type_description, taxi_type
        FROM (
            SELECT * REPLACE ({finite_or_null("trip_distance")} AS trip_distance,
                {finite_or_null("fare_amount")} AS fare_amount,
                {finite_or_null("passenger_count")} AS passenger_count)
            FROM trips WHERE vendor_id IS NOT NULL AND {condition})
        LEFT JOIN payment_lookup ON payment_type_id = {join_key}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY pickup_datetime, dropoff_datetime, vendor_id, trip_distance
            ORDER BY fare_amount DESC NULLS LAST, payment_type NULLS LAST, taxi_type,
                passenger_count NULLS LAST))"""


_STAGING_HISTORY_CTE = _staging(
    "pickup_datetime >= '2019-01-01' AND pickup_datetime < '2025-12-01'"
)

_INTEGER_PASSENGER_COUNT = (
    f"TRY_CAST(trunc({finite_or_null('passenger_count')}) AS BIGINT) AS passenger_count"
)

_REPORT_CTE = f"""report AS (
    SELECT CAST(pickup_datetime AS DATE) AS pickup_date, taxi_type, payment_type_description,
        count(*) AS total_trips, {money_sum("fare_amount")} AS total_fare_amount,
        avg(trip_distance) AS avg_trip_distance
    FROM staging GROUP BY ALL)"""

STAGED_TRIPS = f"WITH {TRIPS_CTE}, {_STAGING_HISTORY_CTE} SELECT * REPLACE ({_INTEGER_PASSENGER_COUNT}) FROM staging"

_LEGACY_RANGE = (
    "taxi_type = 'green' AND pickup_datetime BETWEEN '2019-01-01' AND '2025-12-01'"
)

LEGACY_STAGED_TRIPS = (
    f"WITH {TRIPS_CTE}, {_staging(_LEGACY_RANGE, 'vendor_id')} SELECT * FROM staging"
)

DAILY_REPORT = (
    f"WITH {TRIPS_CTE}, {_STAGING_HISTORY_CTE}, {_REPORT_CTE} SELECT * FROM report"
)

# Each quarter includes files through its last month. Q1 is rerun, so it includes all files.
_ON_TIME_FILTER = r"""year(pickup_datetime) = 2025
    AND TRY_CAST(
        regexp_extract(source_file, '^' || taxi_type || '_tripdata_2025-(\d\d)\.parquet$', 1)
        AS INT) BETWEEN 1 AND if(quarter(pickup_datetime) = 1, 12, 3 * quarter(pickup_datetime))"""

QUARTERLY_BUILT_REPORT = (
    f"WITH {TRIPS_CTE}, {_staging(_ON_TIME_FILTER)}, {_REPORT_CTE} SELECT * FROM report"
)

LAYER_CHECK_RESULTS = f"""
    WITH {TRIPS_CTE}, {_STAGING_HISTORY_CTE}, {_REPORT_CTE},
    outcomes(table_name, check_name, column_name, rows_checked, violations) AS (
        SELECT 'payment_lookup', 'not_null', 'payment_type_id', count(*),
            count(*) - count(payment_type_id) FROM payment_lookup
        UNION ALL SELECT 'payment_lookup', 'not_null', 'payment_type_name', count(*),
            count(*) - count(payment_type_name) FROM payment_lookup
        UNION ALL SELECT 'payment_lookup', 'unique', 'payment_type_id', count(*),
            count(payment_type_id) - count(DISTINCT payment_type_id) FROM payment_lookup
        UNION ALL SELECT 'staging', 'not_null', 'pickup_datetime', count(*),
            count(*) - count(pickup_datetime) FROM staging
        UNION ALL SELECT 'staging', 'row_count_positive', NULL, count(*),
            if(count(*) > 0, 0, 1) FROM staging
        UNION ALL SELECT 'report', 'non_negative', 'total_trips', count(*),
            count(*) FILTER (total_trips < 0) FROM report
        UNION ALL SELECT 'report', 'non_negative', 'total_fare_amount', count(*),
            count(*) FILTER (total_fare_amount < 0) FROM report)
    SELECT *, violations = 0 AS passed FROM outcomes"""

MERGED_TRIPS = f"""
    WITH versions AS (
        SELECT DISTINCT tpep_pickup_datetime AS pickup_datetime,
            tpep_dropoff_datetime AS dropoff_datetime, vendor_id,
            {finite_or_null("trip_distance")} AS trip_distance, {finite_or_null("fare_amount")} AS fare_amount,
            {finite_or_null("tip_amount")} AS tip_amount, {finite_or_null("total_amount")} AS total_amount,
            source_file
        FROM yellow_trips
        WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
            AND vendor_id IS NOT NULL),
    accepted AS (
        SELECT * FROM versions
        QUALIFY 1 = count(*)
            OVER (PARTITION BY pickup_datetime, dropoff_datetime, vendor_id, source_file))
    SELECT * EXCLUDE (source_file), min(source_file) OVER trip AS first_file,
        source_file AS last_file
    FROM accepted
    WINDOW trip AS (PARTITION BY pickup_datetime, dropoff_datetime, vendor_id)
    QUALIFY source_file = max(source_file) OVER trip"""

REPAIRED_DAILY_COUNTS = f"""
    WITH distinct_trips AS (
        SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
            min(source_file) < (SELECT max(source_file) FROM yellow_trips) AS was_known,
            max(source_file) = (SELECT max(source_file) FROM yellow_trips) AS has_arrived
        FROM yellow_trips
        WHERE tpep_pickup_datetime IS NOT NULL AND vendor_id IS NOT NULL
        GROUP BY tpep_pickup_datetime, tpep_dropoff_datetime, vendor_id, {finite_or_null("trip_distance")})
    SELECT pickup_date, count(*) FILTER (was_known) AS trips_before, count(*) AS total_trips,
        CASE WHEN NOT bool_or(was_known) THEN 'added' WHEN bool_or(has_arrived) THEN 'rebuilt'
            ELSE 'kept' END AS action
    FROM distinct_trips GROUP BY pickup_date"""

REDELIVERED_TRIPS = """
    WITH batch AS (
        SELECT * FROM yellow_trips WHERE source_file >= 'yellow_tripdata_2025-10.parquet')
    SELECT * FROM yellow_trips AS kept
    WHERE source_file < 'yellow_tripdata_2025-10.parquet' AND NOT EXISTS (
        SELECT 1 FROM batch WHERE batch.tpep_pickup_datetime = kept.tpep_pickup_datetime)
    UNION ALL SELECT * FROM batch"""

REFRESHED_DAILY_TOTALS = f"""
    SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS total_trips,
        {money_sum("total_amount")} AS total_amount
    FROM yellow_trips
    WHERE CASE
        WHEN tpep_pickup_datetime >= '2025-03-10 12:00:00'
            AND tpep_pickup_datetime < '2025-06-20 12:00:00' THEN {finite_or_null("total_amount")} > 0
        WHEN tpep_pickup_datetime >= '2025-09-01' AND tpep_pickup_datetime < '2025-10-01' THEN false
        ELSE true END
    GROUP BY pickup_date"""

RELOADED_GREEN_TRIPS = f"""
    SELECT source_file, vendor_id, lpep_pickup_datetime AS pickup_datetime,
        lpep_dropoff_datetime AS dropoff_datetime, {_INTEGER_PASSENGER_COUNT}, trip_distance,
        pu_location_id, do_location_id, payment_type, fare_amount, total_amount
    FROM green_trips"""

DAILY_FARES = f"""
    WITH {TRIPS_CTE}
    SELECT CAST(pickup_datetime AS DATE) AS pickup_date, taxi_type, count(*) AS total_trips,
        {money_sum("fare_amount")} AS total_fare_amount
    FROM trips GROUP BY ALL"""
