"""DuckDB reference queries for the reports."""

from tripyard.duckdb_sql import (
    DURATION_MINUTES_SQL,
    TRIPS_CTE,
    to_decimal,
    finite_or_null,
    money_sum,
    sessions,
)

TRIPS_ON_DATE = """
    SELECT DATE '2025-11-15' AS pickup_date, count(*) AS total_trips
    FROM yellow_trips WHERE CAST(tpep_pickup_datetime AS DATE) = DATE '2025-11-15'"""

LONGEST_TRIPS = f"""
    SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime))
        - epoch(date_trunc('second', tpep_pickup_datetime))) / 3600 AS duration_hours
    FROM yellow_trips
    ORDER BY duration_hours DESC NULLS LAST, {", ".join(f"{n} NULLS LAST" for n in range(1, 20))}
    LIMIT 20"""

FIRST_TRIPS = """
    SELECT tpep_pickup_datetime AS pickup_datetime, pu_location_id, do_location_id, trip_distance,
        total_amount
    FROM yellow_trips ORDER BY ALL NULLS LAST LIMIT 1000"""

NUMBERED_TRIPS = """
    SELECT row_number() OVER (ORDER BY source_file, tpep_pickup_datetime, tpep_dropoff_datetime,
            vendor_id, pu_location_id, do_location_id) - 1 AS row_index,
        source_file, tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime, vendor_id, pu_location_id, do_location_id
    FROM yellow_trips"""

TRIPS_WITH_ZONES = """
    SELECT * EXCLUDE (location_id)
    FROM yellow_trips LEFT JOIN taxi_zones ON location_id = pu_location_id"""

ONE_TRIP_PER_ROUTE_KEY = f"""
    WITH {TRIPS_CTE}
    SELECT * FROM (
        SELECT pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
            {finite_or_null("fare_amount")} AS fare_amount, taxi_type, source_file, vendor_id,
            {finite_or_null("trip_distance")} AS trip_distance, {finite_or_null("total_amount")} AS total_amount
        FROM trips)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount
        ORDER BY taxi_type, source_file, vendor_id NULLS FIRST, trip_distance NULLS FIRST,
            total_amount NULLS FIRST)"""

TRIPS_PER_ZONE = """
    SELECT zone_name, count(*) AS total_trips
    FROM yellow_trips LEFT JOIN taxi_zones ON location_id = pu_location_id
    WHERE tpep_pickup_datetime >= '2025-01-01' AND tpep_pickup_datetime < '2025-12-01'
    GROUP BY zone_name"""

LEAST_FREQUENT_ZONES = """
    SELECT zone_name, count(*) AS total_trips
    FROM yellow_trips LEFT JOIN taxi_zones ON location_id = pu_location_id
    GROUP BY zone_name ORDER BY total_trips, zone_name NULLS LAST LIMIT 5"""

MONTHLY_ZONE_REVENUE = f"""
    WITH {TRIPS_CTE},
    months AS (
        SELECT taxi_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
            pu_location_id, borough, zone_name, count(*) AS total_trips,
            {money_sum("fare_amount")} AS fare_amount, {money_sum("tip_amount")} AS tip_amount,
            {money_sum("total_amount")} AS total_amount
        FROM trips LEFT JOIN taxi_zones ON location_id = pu_location_id
        WHERE pickup_datetime IS NOT NULL
        GROUP BY ALL)
    SELECT months.*, round(months.total_amount - earlier.total_amount, 2) AS revenue_change
    FROM months LEFT JOIN months AS earlier
        ON earlier.taxi_type = months.taxi_type
        AND earlier.pu_location_id IS NOT DISTINCT FROM months.pu_location_id
        AND earlier.pickup_month + INTERVAL 1 MONTH = months.pickup_month"""

BOROUGH_FLOWS = f"""
    WITH {TRIPS_CTE}
    SELECT CAST(3 - grouping(taxi_type) - grouping(origin.borough) - grouping(destination.borough)
            AS INT) AS depth,
        taxi_type, origin.borough AS pickup_borough, destination.borough AS dropoff_borough,
        count(*) AS total_trips, {money_sum("total_amount")} AS total_amount
    FROM trips
    LEFT JOIN taxi_zones AS origin ON origin.location_id = pu_location_id
    LEFT JOIN taxi_zones AS destination ON destination.location_id = do_location_id
    GROUP BY ROLLUP (taxi_type, origin.borough, destination.borough)
    HAVING count(*) > 0"""

TOP_ROUTES = f"""
    WITH {TRIPS_CTE},
    routes AS (
        SELECT taxi_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
            pu_location_id, do_location_id, count(*) AS total_trips
        FROM trips
        WHERE pickup_datetime IS NOT NULL AND pu_location_id IS NOT NULL
            AND do_location_id IS NOT NULL
        GROUP BY ALL)
    SELECT taxi_type, pickup_month,
        CAST(row_number() OVER (PARTITION BY taxi_type, pickup_month
            ORDER BY total_trips DESC, pu_location_id, do_location_id) AS INT) AS route_rank,
        pu_location_id, do_location_id, origin.zone_name AS pickup_zone,
        destination.zone_name AS dropoff_zone, total_trips,
        total_trips / sum(total_trips) OVER (PARTITION BY taxi_type, pickup_month) AS share
    FROM routes
    LEFT JOIN taxi_zones AS origin ON origin.location_id = pu_location_id
    LEFT JOIN taxi_zones AS destination ON destination.location_id = do_location_id
    QUALIFY route_rank <= 10"""

ROUTE_DURATIONS = f"""
    WITH {TRIPS_CTE}
    SELECT pu_location_id, do_location_id, count(*) AS total_trips,
        quantile_cont({DURATION_MINUTES_SQL}, 0.5) AS median_minutes,
        quantile_cont({DURATION_MINUTES_SQL}, 0.9) AS p90_minutes
    FROM trips
    WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
        AND dropoff_datetime > pickup_datetime
    GROUP BY pu_location_id, do_location_id"""

FARE_OUTLIERS = f"""
    WITH fares AS (
        SELECT *, round({to_decimal("fare_amount")}, 2) AS fare
        FROM yellow_trips WHERE {finite_or_null("fare_amount")} > 0),
    routes AS (
        SELECT pu_location_id, do_location_id, count(*) AS n, list(fare ORDER BY fare) AS sorted
        FROM fares GROUP BY ALL HAVING n >= 8),
    limits AS (
        SELECT pu_location_id, do_location_id,
            4 * sorted[(3 * n + 3) // 4] - 3 * sorted[(n + 3) // 4] AS fence
        FROM routes)
    SELECT pu_location_id, do_location_id, tpep_pickup_datetime AS pickup_datetime, vendor_id,
        fare_amount, CAST(fence AS DOUBLE) AS fare_limit
    FROM fares JOIN limits USING (pu_location_id, do_location_id)
    WHERE fare > fence"""

HOURLY_PAYMENT_MIX = f"""
    WITH {TRIPS_CTE},
    paid AS (
        SELECT *, coalesce(payment_type_name, '') AS payment,
            payment = 'card' AND {finite_or_null("fare_amount")} > 0 AND {finite_or_null("tip_amount")} >= 0
                AS rated
        FROM trips LEFT JOIN payment_lookup ON payment_type_id = payment_type
        WHERE pickup_datetime IS NOT NULL)
    SELECT taxi_type, CAST(isodow(pickup_datetime) AS INT) AS weekday,
        CAST(hour(pickup_datetime) AS INT) AS pickup_hour,
        count(*) FILTER (payment = 'card') AS card_trips,
        count(*) FILTER (payment = 'cash') AS cash_trips,
        count(*) FILTER (payment NOT IN ('card', 'cash')) AS other_trips,
        sum(tip_amount) FILTER (rated) / sum(fare_amount) FILTER (rated) AS card_tip_rate
    FROM paid GROUP BY ALL"""

ZONE_DAILY_TREND = f"""
    WITH {TRIPS_CTE},
    calendar AS (
        SELECT location_id, DATE '2025-01-01' + CAST(unnest(range(334)) AS INT) AS pickup_date
        FROM taxi_zones),
    series AS (
        SELECT location_id, pickup_date, count(pickup_datetime) AS total_trips
        FROM calendar LEFT JOIN trips
            ON pu_location_id = location_id AND CAST(pickup_datetime AS DATE) = pickup_date
        GROUP BY ALL)
    SELECT *, avg(total_trips) OVER (days ROWS 6 PRECEDING) AS mean_7_days,
        total_trips - lag(total_trips, 7) OVER days AS week_change
    FROM series WINDOW days AS (PARTITION BY location_id ORDER BY pickup_date)"""

DAILY_PEAKS = f"""
    WITH {TRIPS_CTE},
    changes(instant, change) AS (
        SELECT pickup_datetime, 1 FROM trips WHERE dropoff_datetime > pickup_datetime
        UNION ALL SELECT dropoff_datetime, -1 FROM trips WHERE dropoff_datetime > pickup_datetime
        UNION ALL SELECT *, 0
            FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY)),
    levels AS (SELECT instant, sum(change) OVER (ORDER BY instant) AS under_way FROM changes)
    SELECT CAST(instant AS DATE) AS trip_date, CAST(under_way AS BIGINT) AS peak_trips,
        instant AS peak_at
    FROM levels WHERE year(instant) = 2025
    QUALIFY row_number() OVER (PARTITION BY trip_date ORDER BY under_way DESC, instant) = 1"""

CITY_SESSIONS = f"""
    WITH pickups AS (
        SELECT lpep_pickup_datetime AS pickup_datetime, pu_location_id
        FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL)
    {sessions("pickups", "true")}"""

HEAVY_ROUTES = f"""
    WITH {TRIPS_CTE}
    SELECT pu_location_id, do_location_id, count(*) AS estimated_trips,
        CAST(sum(count(*)) OVER () AS BIGINT) AS all_trips
    FROM trips WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
    GROUP BY pu_location_id, do_location_id
    QUALIFY 500 * estimated_trips >= all_trips"""

DISTINCT_TRIP_COUNTS = f"""
    WITH {TRIPS_CTE}
    SELECT taxi_type, source_file, count(*) AS row_count,
        count(DISTINCT (pickup_datetime, dropoff_datetime, vendor_id, {finite_or_null("trip_distance")}))
            AS distinct_trips
    FROM trips GROUP BY GROUPING SETS ((taxi_type, source_file), (taxi_type))"""

SORTED_MONTHLY_FARES = f"""
    WITH {TRIPS_CTE}
    SELECT taxi_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
        list(fare_amount ORDER BY fare_amount) AS fares
    FROM trips WHERE pickup_datetime IS NOT NULL AND isfinite(fare_amount)
    GROUP BY ALL"""

ZONE_EDGES = f"""
    WITH {TRIPS_CTE}
    SELECT pu_location_id, do_location_id, count(*) AS trips,
        quantile_disc(seconds, 0.5) FILTER (seconds >= 1) AS median_seconds
    FROM (
        SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) // 1000000 AS seconds
        FROM trips)
    WHERE pu_location_id IN (SELECT location_id FROM taxi_zones)
        AND do_location_id IN (SELECT location_id FROM taxi_zones)
    GROUP BY pu_location_id, do_location_id"""
