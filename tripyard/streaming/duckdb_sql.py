"""DuckDB reference queries for the streaming jobs' output after all input has been processed."""

from tripyard.duckdb_sql import (
    finite_or_null,
    json_of_type,
    json_value,
    money_sum,
    parse_timestamp,
    sessions,
)


def _decoded(fleet: str, fields: dict[str, tuple[str, str]], pickup_expr: str) -> str:
    """Build the CTEs `<fleet>_decoded` (with a rejection `reason`) and `<fleet>_rides` (valid rows)."""
    select_list = ", ".join(
        f"{json_value('message', f'$.{key}', field_type)} AS {column}"
        for column, (key, field_type) in fields.items()
    )
    has_type_mismatch = " OR ".join(
        f"{column} IS NULL AND json_type(message, '$.{key}') <> 'NULL'"
        for column, (key, _) in fields.items()
    )
    return f"""
    {fleet}_decoded AS (
        SELECT *, {pickup_expr} AS pickup_datetime,
            CASE WHEN coalesce(payload, '') = '' THEN 'empty' WHEN message IS NULL THEN 'not_object'
                WHEN {has_type_mismatch} THEN 'mistyped_field'
                WHEN pickup_datetime IS NULL THEN 'no_pickup_time' END AS reason
        FROM (
            SELECT *, {select_list}
            FROM (SELECT *, {json_of_type("payload", "OBJECT")} AS message FROM {fleet}_messages))),
    {fleet}_rides AS (SELECT * FROM {fleet}_decoded WHERE reason IS NULL)"""


_SHARED_FIELDS = {
    "pu_location_id": ("PULocationID", "integer"),
    "do_location_id": ("DOLocationID", "integer"),
    "trip_distance": ("trip_distance", "float"),
    "total_amount": ("total_amount", "float"),
}

_YELLOW_CTE = _decoded(
    "yellow",
    {**_SHARED_FIELDS, "millis": ("tpep_pickup_datetime", "integer")},
    "epoch_ms(millis)",
)

_GREEN_CTE = _decoded(
    "green",
    {
        **_SHARED_FIELDS,
        "lpep_pickup_datetime": ("lpep_pickup_datetime", "string"),
        "lpep_dropoff_datetime": ("lpep_dropoff_datetime", "string"),
        "passenger_count": ("passenger_count", "integer"),
        "tip_amount": ("tip_amount", "float"),
    },
    parse_timestamp("lpep_pickup_datetime"),
)

_HOURLY_WINDOW = "date_trunc('hour', pickup_datetime) AS window_start"
_FIVE_MINUTE_WINDOW = "time_bucket(INTERVAL 5 MINUTE, pickup_datetime)"

PUBLISHED_YELLOW_VALUES = f"""
    SELECT pu_location_id, do_location_id, {finite_or_null("trip_distance")} AS trip_distance,
        {finite_or_null("total_amount")} AS total_amount,
        epoch_ms(date_trunc('millisecond', tpep_pickup_datetime)) AS pickup_millis
    FROM yellow_trips
    WHERE tpep_pickup_datetime IS NOT NULL AND pu_location_id IS NOT NULL
        AND do_location_id IS NOT NULL"""

PUBLISHED_GREEN_VALUES = f"""
    SELECT coalesce(strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), 'NaT')
            AS lpep_pickup_datetime,
        coalesce(strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), 'NaT')
            AS lpep_dropoff_datetime,
        coalesce(pu_location_id, 0) AS pu_location_id,
        coalesce(do_location_id, 0) AS do_location_id,
        coalesce(TRY_CAST(trunc({finite_or_null("passenger_count")}) AS BIGINT), 1) AS passenger_count,
        coalesce({finite_or_null("trip_distance")}, 0) AS trip_distance,
        coalesce({finite_or_null("tip_amount")}, 0) AS tip_amount,
        coalesce({finite_or_null("total_amount")}, 0) AS total_amount
    FROM green_trips"""

RANKED_HOURLY_TIPS = f"""
    SELECT date_trunc('hour', lpep_pickup_datetime) AS window_start, count(*) AS num_trips,
        coalesce({money_sum("tip_amount")}, 0) AS total_tip,
        rank() OVER (ORDER BY total_tip DESC) AS tip_rank
    FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL GROUP BY window_start"""

YELLOW_RIDES = f"""
    WITH {_YELLOW_CTE}
    SELECT pu_location_id, do_location_id, trip_distance, total_amount, pickup_datetime
    FROM yellow_decoded WHERE coalesce(reason, 'no_pickup_time') = 'no_pickup_time'"""

GREEN_RIDES = f"""
    WITH {_GREEN_CTE}
    SELECT lpep_pickup_datetime, lpep_dropoff_datetime, pu_location_id, do_location_id,
        passenger_count, trip_distance, tip_amount, total_amount
    FROM green_decoded WHERE coalesce(reason, 'no_pickup_time') = 'no_pickup_time'"""

DISTINCT_RIDES = f"""
    WITH {_YELLOW_CTE}
    SELECT DISTINCT payload, pickup_datetime, pu_location_id, total_amount FROM yellow_rides"""

DEAD_LETTERS = f"""
    WITH {_YELLOW_CTE}, {_GREEN_CTE}
    SELECT 'yellow' AS taxi_type, shard_id, msg_offset, payload, reason
    FROM yellow_decoded WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'green', shard_id, msg_offset, payload, reason
    FROM green_decoded WHERE reason IS NOT NULL"""

HOURLY_REVENUE = f"""
    WITH {_YELLOW_CTE}
    SELECT {_HOURLY_WINDOW}, pu_location_id, count(*) AS num_trips,
        {money_sum("total_amount")} AS total_revenue
    FROM yellow_rides GROUP BY ALL"""

FIVE_MINUTE_COUNTS = f"""
    WITH {_GREEN_CTE}
    SELECT {_FIVE_MINUTE_WINDOW} AS window_start, pu_location_id, count(*) AS num_trips
    FROM green_rides GROUP BY ALL"""

HOURLY_TIPS = f"""
    WITH {_GREEN_CTE}
    SELECT {_HOURLY_WINDOW}, pu_location_id, {money_sum("tip_amount")} AS total_tip
    FROM green_rides GROUP BY ALL"""

LATE_CORRECTIONS = f"""
    WITH {_YELLOW_CTE}
    SELECT window_start, pu_location_id, count(*) FILTER (NOT is_late) AS on_time_trips,
        count(*) AS num_trips, {money_sum("if(is_late, total_amount, NULL)")} AS late_revenue,
        {money_sum("total_amount")} AS total_revenue
    FROM (
        SELECT *, {_HOURLY_WINDOW}, arrived_at > window_start + INTERVAL 3605 SECOND AS is_late
        FROM yellow_rides)
    GROUP BY window_start, pu_location_id HAVING bool_or(is_late)"""

# A stored topic is read as a single batch, so no ride arrives after its window has been emitted.
CLOSED_WINDOW_COUNTS = f"""
    WITH {_YELLOW_CTE}
    SELECT {_FIVE_MINUTE_WINDOW} AS window_start, pu_location_id, count(*) AS num_trips
    FROM yellow_rides
    WHERE window_start + INTERVAL 305 SECOND <= (SELECT max(pickup_datetime) FROM yellow_rides)
    GROUP BY ALL"""

BOROUGH_DEMAND = f"""
    WITH {_YELLOW_CTE}
    SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, borough,
        count(*) AS num_trips, {money_sum("total_amount")} AS total_revenue
    FROM (
        SELECT *, {_FIVE_MINUTE_WINDOW} - to_minutes(unnest([0, 5, 10])) AS window_start
        FROM yellow_rides)
    LEFT JOIN taxi_zones ON location_id = pu_location_id
    GROUP BY ALL"""

HOURLY_DISTINCT_ROUTES = f"""
    WITH {_YELLOW_CTE}
    SELECT {_HOURLY_WINDOW}, count(*) AS num_trips,
        count(DISTINCT (pu_location_id, do_location_id)) AS distinct_routes
    FROM yellow_rides WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
    GROUP BY ALL"""

BUSIEST_ZONES = f"""
    WITH {_GREEN_CTE}
    SELECT window_start,
        CAST(row_number() OVER (PARTITION BY window_start ORDER BY num_trips DESC, pu_location_id)
            AS INT) AS zone_rank,
        pu_location_id, zone_name, num_trips
    FROM (
        SELECT {_HOURLY_WINDOW}, pu_location_id, zone_name, count(*) AS num_trips
        FROM green_rides JOIN taxi_zones ON location_id = pu_location_id GROUP BY ALL)
    QUALIFY zone_rank <= 3"""

CITY_SESSIONS = f"WITH {_GREEN_CTE} {sessions('green_rides', 'true')}"

LOCATION_SESSIONS = f"WITH {_GREEN_CTE} {sessions('green_rides', 'pu_location_id')}"

ZONE_STATUS = f"""
    WITH {_YELLOW_CTE}
    SELECT pu_location_id, count(*) AS num_trips, {money_sum("total_amount")} AS total_revenue,
        max(pickup_datetime) AS last_pickup,
        last(do_location_id ORDER BY pickup_datetime, shard_id, msg_offset) AS last_do_location_id,
        last(total_amount ORDER BY pickup_datetime, shard_id, msg_offset) AS last_total_amount
    FROM yellow_rides GROUP BY pu_location_id"""

SHARD_LAGS = f"""
    WITH {_YELLOW_CTE}
    SELECT shard_id, count(*) AS rides, count(*) FILTER (behind > 0) AS out_of_order,
        count(*) FILTER (behind > 5000) AS late, max(behind) AS max_lag_millis
    FROM (
        SELECT shard_id,
            max(millis) OVER (PARTITION BY shard_id ORDER BY msg_offset) - millis AS behind
        FROM yellow_rides)
    GROUP BY shard_id"""

COMPETING_PICKUPS = f"""
    WITH {_YELLOW_CTE}, {_GREEN_CTE}
    SELECT green.shard_id, green.msg_offset, green.pickup_datetime, green.pu_location_id,
        count(yellow.shard_id) AS yellow_pickups
    FROM green_rides AS green LEFT JOIN yellow_rides AS yellow
        ON yellow.pu_location_id = green.pu_location_id
        AND yellow.pickup_datetime >= green.pickup_datetime - INTERVAL 5 MINUTE
        AND yellow.pickup_datetime <= green.pickup_datetime + INTERVAL 5 MINUTE
    GROUP BY ALL"""
