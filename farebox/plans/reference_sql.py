"""Reference SQL for DuckDB: what each trip and monitoring query returns.

Written independently of the DataFrame code, over the source tables
registered as views under their own names (``trips_raw``, ``job_runs``, ...).
The test suite runs both and compares.  Queries whose answers are not fixed
(approximate medians, written folders, streams) have no entry; their tests
check properties instead.

Rounding follows the library's rule: to 9 places first, then half away from
zero, done on DECIMAL(38, 9).  Ratios divide by NULLIF(d, 0).
"""

from __future__ import annotations


def _r(expr: str, places: int) -> str:
    return f"round(CAST(({expr}) AS DECIMAL(38,9)), {places})::DOUBLE"


def _pct(part: str, whole: str) -> str:
    return f"(100.0 * ({part}) / NULLIF(({whole}), 0))"


# Cleaned and enriched trips (the staging table), from trips_raw.
STAGING_CTES = f"""
clean AS (
    SELECT *,
        (epoch(date_trunc('second', tpep_dropoff_datetime))
         - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration_minutes
    FROM trips_raw
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL AND total_amount IS NOT NULL
      AND passenger_count BETWEEN 1 AND 8
      AND NOT isnan(trip_distance) AND trip_distance BETWEEN 0.1 AND 100
      AND total_amount BETWEEN 0 AND 1000
      AND tpep_pickup_datetime < tpep_dropoff_datetime
),
timed AS (
    SELECT *,
        CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
        CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week,
        CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
        {_r("trip_distance / NULLIF(trip_duration_minutes / 60.0, 0)", 2)} AS average_speed_mph,
        {_r("fare_amount / NULLIF(trip_distance, 0)", 2)} AS fare_per_mile
    FROM clean
    WHERE trip_duration_minutes BETWEEN 1 AND 480
),
staging AS (
    SELECT *,
        CASE WHEN pickup_hour BETWEEN 6 AND 11 THEN 'Morning'
             WHEN pickup_hour BETWEEN 12 AND 17 THEN 'Afternoon'
             WHEN pickup_hour BETWEEN 18 AND 21 THEN 'Evening'
             ELSE 'Night' END AS time_of_day_category,
        CASE WHEN pickup_day_of_week IN (1, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
        CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
             WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided Trip'
             ELSE 'Other' END AS payment_method,
        CASE RatecodeID WHEN 1 THEN 'Standard Rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
             WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated Fare' WHEN 6 THEN 'Group Ride'
             ELSE 'Unknown' END AS rate_code_desc,
        CASE WHEN average_speed_mph > 60 THEN 'High Speed'
             WHEN fare_per_mile > 10 THEN 'High Fare Rate'
             WHEN trip_distance > 50 THEN 'Long Distance'
             ELSE 'Normal' END AS data_quality_flag,
        CASE WHEN trip_distance <= 1 THEN 'Short (≤1 mile)'
             WHEN trip_distance <= 5 THEN 'Medium (1-5 miles)'
             WHEN trip_distance <= 10 THEN 'Long (5-10 miles)'
             ELSE 'Very Long (>10 miles)' END AS distance_category
    FROM timed
)"""

# The five marts, unrounded, plus their typed forms (measures at the typed scale).
MART_CTES = f"""{STAGING_CTES},
daily_base AS (
    SELECT pickup_date, day_type,
        count(*) AS total_trips, sum(total_amount) AS total_revenue,
        avg(total_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
        avg(trip_duration_minutes) AS avg_duration, avg(average_speed_mph) AS avg_speed,
        max(total_amount) AS max_fare, min(total_amount) AS min_fare,
        count(*) FILTER (WHERE payment_method = 'Credit Card') AS credit_card_trips,
        count(*) FILTER (WHERE payment_method = 'Cash') AS cash_trips,
        sum(passenger_count) AS total_passengers,
        count(*) FILTER (WHERE data_quality_flag <> 'Normal') AS anomaly_trips
    FROM staging GROUP BY pickup_date, day_type
),
daily_summary AS (
    SELECT *,
        {_r("total_revenue / NULLIF(total_trips, 0)", 2)} AS revenue_per_trip,
        {_r(_pct("credit_card_trips", "total_trips"), 1)} AS credit_card_percentage,
        {_r("total_passengers / NULLIF(total_trips, 0)", 1)} AS avg_passengers_per_trip,
        {_r(_pct("anomaly_trips", "total_trips"), 2)} AS anomaly_percentage
    FROM daily_base
),
hourly_base AS (
    SELECT pickup_hour, time_of_day_category, day_type,
        count(*) AS trip_count, avg(total_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
        avg(trip_duration_minutes) AS avg_duration, avg(average_speed_mph) AS avg_speed,
        sum(total_amount) AS total_revenue, stddev_samp(total_amount) AS fare_stddev
    FROM staging GROUP BY pickup_hour, time_of_day_category, day_type
),
hourly_patterns AS (
    SELECT *,
        {_r("total_revenue", 2)} AS revenue_per_hour,
        {_r("fare_stddev / NULLIF(avg_fare, 0)", 3)} AS fare_coefficient_of_variation
    FROM hourly_base
),
payment_analysis AS (
    SELECT payment_method, day_type,
        count(*) AS trip_count, sum(total_amount) AS total_revenue,
        avg(total_amount) AS avg_fare, avg(trip_distance) AS avg_distance, avg(tip_amount) AS avg_tip,
        {_r(_pct("avg(tip_amount)", "avg(total_amount) - avg(tip_amount)"), 1)} AS avg_tip_percentage
    FROM staging GROUP BY payment_method, day_type
),
distance_analysis AS (
    SELECT distance_category, time_of_day_category,
        count(*) AS trip_count, avg(total_amount) AS avg_fare,
        avg(trip_duration_minutes) AS avg_duration, avg(average_speed_mph) AS avg_speed,
        sum(total_amount) AS total_revenue, avg(fare_per_mile) AS avg_fare_per_mile,
        {_r("sum(total_amount) / NULLIF(count(*), 0)", 2)} AS fare_efficiency
    FROM staging GROUP BY distance_category, time_of_day_category
),
location_analysis AS (
    SELECT rate_code_desc, day_type,
        count(*) AS trip_count, avg(total_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
        avg(trip_duration_minutes) AS avg_duration, sum(total_amount) AS total_revenue,
        count(*) AS market_share_rank
    FROM staging GROUP BY rate_code_desc, day_type
),
typed_daily AS (
    SELECT pickup_date, day_type, total_trips,
        {_r("total_revenue", 2)} AS total_revenue, {_r("avg_fare", 2)} AS avg_fare,
        {_r("avg_distance", 2)} AS avg_distance, {_r("avg_duration", 2)} AS avg_duration,
        {_r("avg_speed", 2)} AS avg_speed, {_r("max_fare", 2)} AS max_fare, {_r("min_fare", 2)} AS min_fare,
        credit_card_trips, cash_trips, CAST(total_passengers AS BIGINT) AS total_passengers, anomaly_trips,
        {_r("revenue_per_trip", 2)} AS revenue_per_trip,
        {_r("credit_card_percentage", 2)} AS credit_card_percentage,
        {_r("avg_passengers_per_trip", 2)} AS avg_passengers_per_trip,
        {_r("anomaly_percentage", 2)} AS anomaly_percentage
    FROM daily_summary
),
typed_hourly AS (
    SELECT pickup_hour, time_of_day_category, day_type, trip_count,
        {_r("avg_fare", 2)} AS avg_fare, {_r("avg_distance", 2)} AS avg_distance,
        {_r("avg_duration", 2)} AS avg_duration, {_r("avg_speed", 2)} AS avg_speed,
        {_r("total_revenue", 2)} AS total_revenue, {_r("fare_stddev", 2)} AS fare_stddev,
        {_r("revenue_per_hour", 2)} AS revenue_per_hour,
        {_r("fare_coefficient_of_variation", 3)} AS fare_coefficient_of_variation
    FROM hourly_patterns
),
typed_payment AS (
    SELECT payment_method, day_type, trip_count,
        {_r("total_revenue", 2)} AS total_revenue, {_r("avg_fare", 2)} AS avg_fare,
        {_r("avg_distance", 2)} AS avg_distance, {_r("avg_tip", 2)} AS avg_tip,
        {_r("avg_tip_percentage", 2)} AS avg_tip_percentage
    FROM payment_analysis
),
typed_distance AS (
    SELECT distance_category, time_of_day_category, trip_count,
        {_r("avg_fare", 2)} AS avg_fare, {_r("avg_duration", 2)} AS avg_duration,
        {_r("avg_speed", 2)} AS avg_speed, {_r("total_revenue", 2)} AS total_revenue,
        {_r("avg_fare_per_mile", 2)} AS avg_fare_per_mile, {_r("fare_efficiency", 2)} AS fare_efficiency
    FROM distance_analysis
),
typed_location AS (
    SELECT rate_code_desc, day_type, trip_count,
        {_r("avg_fare", 2)} AS avg_fare, {_r("avg_distance", 2)} AS avg_distance,
        {_r("avg_duration", 2)} AS avg_duration, {_r("total_revenue", 2)} AS total_revenue,
        CAST(market_share_rank AS DOUBLE) AS market_share_rank
    FROM location_analysis
)"""


def _q(body: str, ctes: str = MART_CTES) -> str:
    return f"WITH {ctes}\n{body}"


# ------------------------------------------------------------- jobs and marts

RAW_TO_STAGING_SQL = _q(
    """SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
        store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
        tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee,
        trip_duration_minutes, pickup_hour, pickup_day_of_week, pickup_date, time_of_day_category, day_type,
        average_speed_mph, payment_method, rate_code_desc, fare_per_mile, data_quality_flag,
        '2024-02' AS source_month
    FROM staging""",
    STAGING_CTES,
)
CLEANING_AUDIT_SQL = _q(
    f"""SELECT (SELECT count(*) FROM trips_raw) AS initial_count,
        (SELECT count(*) FROM staging) AS final_count,
        (SELECT count(*) FROM trips_raw) - (SELECT count(*) FROM staging) AS removed_count,
        {_r(_pct("(SELECT count(*) FROM trips_raw) - (SELECT count(*) FROM staging)", "(SELECT count(*) FROM trips_raw)"), 2)} AS removal_rate""",
    STAGING_CTES,
)
REJECTED_TRIPS_BY_RULE_SQL = f"""
WITH ruled AS (
    SELECT CASE
        WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL OR passenger_count IS NULL
             OR trip_distance IS NULL OR total_amount IS NULL THEN 'null_required'
        WHEN NOT passenger_count BETWEEN 1 AND 8 THEN 'passengers_out_of_range'
        WHEN isnan(trip_distance) OR NOT trip_distance BETWEEN 0.1 AND 100 THEN 'distance_out_of_range'
        WHEN NOT total_amount BETWEEN 0 AND 1000 THEN 'total_out_of_range'
        WHEN NOT tpep_pickup_datetime < tpep_dropoff_datetime THEN 'dropoff_not_after_pickup'
        WHEN NOT (epoch(date_trunc('second', tpep_dropoff_datetime))
                  - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 BETWEEN 1 AND 480
             THEN 'duration_out_of_range'
        END AS rule
    FROM trips_raw
)
SELECT rule, count(*) AS rejected_rows,
    {_r(_pct("count(*)", "(SELECT count(*) FROM trips_raw)"), 2)} AS share_pct
FROM ruled WHERE rule IS NOT NULL GROUP BY rule
"""
REJECTS_BY_DAY_SQL = """
WITH ruled AS (
    SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, CASE
        WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL OR passenger_count IS NULL
             OR trip_distance IS NULL OR total_amount IS NULL THEN 'null_required'
        WHEN NOT passenger_count BETWEEN 1 AND 8 THEN 'passengers_out_of_range'
        WHEN isnan(trip_distance) OR NOT trip_distance BETWEEN 0.1 AND 100 THEN 'distance_out_of_range'
        WHEN NOT total_amount BETWEEN 0 AND 1000 THEN 'total_out_of_range'
        WHEN NOT tpep_pickup_datetime < tpep_dropoff_datetime THEN 'dropoff_not_after_pickup'
        WHEN NOT (epoch(date_trunc('second', tpep_dropoff_datetime))
                  - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 BETWEEN 1 AND 480
             THEN 'duration_out_of_range'
        END AS rule
    FROM trips_raw
)
SELECT pickup_date, rule, count(*) AS rejected_rows FROM ruled WHERE rule IS NOT NULL GROUP BY pickup_date, rule
"""
STAGING_SUMMARY_SQL = _q(
    """SELECT avg(total_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
        avg(trip_duration_minutes) AS avg_duration, count(*) AS total_trips FROM staging""",
    STAGING_CTES,
)
DAILY_SUMMARY_SQL = _q("SELECT * FROM daily_summary")
HOURLY_PATTERNS_SQL = _q("SELECT * FROM hourly_patterns")
DISTANCE_ANALYSIS_SQL = _q("SELECT * FROM distance_analysis")
LOCATION_ANALYSIS_SQL = _q("SELECT * FROM location_analysis")
STAGING_TO_MARTS_SQL = _q(
    """SELECT 'daily_summary' AS table_name, count(*) AS row_count FROM daily_summary
    UNION ALL SELECT 'hourly_patterns', count(*) FROM hourly_patterns
    UNION ALL SELECT 'payment_analysis', count(*) FROM payment_analysis
    UNION ALL SELECT 'distance_analysis', count(*) FROM distance_analysis
    UNION ALL SELECT 'location_analysis', count(*) FROM location_analysis"""
)
LOAD_TYPED_MARTS_SQL = _q(
    f"""SELECT pickup_date, day_type, total_trips,
        CAST({_r("total_revenue", 2)} AS DECIMAL(12,2)) AS total_revenue,
        CAST({_r("avg_fare", 2)} AS DECIMAL(8,2)) AS avg_fare,
        CAST({_r("avg_distance", 2)} AS DECIMAL(8,2)) AS avg_distance,
        CAST({_r("avg_duration", 2)} AS DECIMAL(8,2)) AS avg_duration,
        CAST({_r("avg_speed", 2)} AS DECIMAL(6,2)) AS avg_speed,
        CAST({_r("max_fare", 2)} AS DECIMAL(10,2)) AS max_fare,
        CAST({_r("min_fare", 2)} AS DECIMAL(8,2)) AS min_fare,
        credit_card_trips, cash_trips, CAST(total_passengers AS BIGINT) AS total_passengers, anomaly_trips,
        CAST({_r("revenue_per_trip", 2)} AS DECIMAL(8,2)) AS revenue_per_trip,
        CAST({_r("credit_card_percentage", 2)} AS DECIMAL(5,2)) AS credit_card_percentage,
        CAST({_r("avg_passengers_per_trip", 2)} AS DECIMAL(4,2)) AS avg_passengers_per_trip,
        CAST({_r("anomaly_percentage", 2)} AS DECIMAL(5,2)) AS anomaly_percentage
    FROM daily_summary"""
)

# ------------------------------------------------------------------- reports

DAILY_OVERVIEW_SQL = _q(
    """SELECT pickup_date, day_type, total_trips, total_revenue, revenue_per_trip, avg_fare, avg_distance,
        credit_card_percentage, anomaly_percentage FROM typed_daily ORDER BY pickup_date DESC"""
)
DAY_TYPE_REVENUE_SQL = _q(
    """SELECT day_type, count(DISTINCT pickup_date) AS days_analyzed, avg(total_trips) AS avg_daily_trips,
        avg(total_revenue) AS avg_daily_revenue, avg(revenue_per_trip) AS avg_revenue_per_trip,
        max(total_revenue) AS peak_daily_revenue, min(total_revenue) AS lowest_daily_revenue
    FROM typed_daily GROUP BY day_type ORDER BY avg_daily_revenue DESC"""
)
HOURLY_DEMAND_SQL = _q(
    """SELECT pickup_hour, time_of_day_category, CAST(sum(trip_count) AS BIGINT) AS total_trips,
        avg(avg_fare) AS avg_fare, sum(total_revenue) AS total_revenue, avg(avg_speed) AS avg_speed_mph
    FROM typed_hourly GROUP BY pickup_hour, time_of_day_category ORDER BY pickup_hour"""
)
PEAK_REVENUE_HOURS_SQL = _q(
    """SELECT pickup_hour, time_of_day_category, hourly_revenue, revenue_rank FROM (
        SELECT pickup_hour, time_of_day_category, sum(total_revenue) AS hourly_revenue,
            CAST(rank() OVER (ORDER BY sum(total_revenue) DESC) AS INTEGER) AS revenue_rank
        FROM typed_hourly GROUP BY pickup_hour, time_of_day_category)
    ORDER BY revenue_rank, pickup_hour, time_of_day_category LIMIT 10"""
)
SPEED_BY_TIME_OF_DAY_SQL = _q(
    """SELECT time_of_day_category, count(*) AS data_points, avg(avg_speed) AS avg_speed_mph,
        min(avg_speed) AS min_speed_mph, max(avg_speed) AS max_speed_mph, stddev_samp(avg_speed) AS speed_variation
    FROM typed_hourly GROUP BY time_of_day_category ORDER BY avg_speed_mph DESC"""
)
PAYMENT_SHARE_SQL = _q(
    f"""SELECT payment_method, CAST(sum(trip_count) AS BIGINT) AS total_trips, sum(total_revenue) AS total_revenue,
        avg(avg_fare) AS avg_fare, avg(avg_tip) AS avg_tip, avg(avg_tip_percentage) AS avg_tip_percentage,
        {_r(_pct("sum(trip_count)", "(SELECT sum(trip_count) FROM typed_payment)"), 2)} AS market_share_pct
    FROM typed_payment GROUP BY payment_method ORDER BY total_trips DESC"""
)
PAYMENT_BY_DAY_TYPE_SQL = _q(
    """SELECT payment_method, day_type, CAST(sum(trip_count) AS BIGINT) AS trips,
        avg(avg_tip_percentage) AS avg_tip_pct, avg(avg_fare) AS avg_fare
    FROM typed_payment GROUP BY payment_method, day_type ORDER BY payment_method, day_type"""
)
DISTANCE_SHARE_SQL = _q(
    f"""SELECT distance_category, CAST(sum(trip_count) AS BIGINT) AS total_trips, avg(avg_fare) AS avg_fare,
        avg(avg_duration) AS avg_duration_min, avg(avg_speed) AS avg_speed_mph,
        avg(fare_efficiency) AS fare_efficiency,
        {_r(_pct("sum(trip_count)", "(SELECT sum(trip_count) FROM typed_distance)"), 2)} AS trip_share_pct
    FROM typed_distance GROUP BY distance_category ORDER BY total_trips DESC"""
)
DISTANCE_BY_TIME_OF_DAY_SQL = _q(
    """SELECT time_of_day_category, count(DISTINCT distance_category) AS distance_categories,
        avg(avg_speed) AS avg_speed_mph, avg(fare_efficiency) AS avg_fare_efficiency,
        sum(total_revenue) AS total_revenue
    FROM typed_distance GROUP BY time_of_day_category ORDER BY avg_speed_mph DESC"""
)
RATE_CODE_PERFORMANCE_SQL = _q(
    """SELECT rate_code_desc, CAST(sum(trip_count) AS BIGINT) AS total_trips, avg(avg_fare) AS avg_fare,
        avg(avg_distance) AS avg_distance, avg(avg_duration) AS avg_duration,
        sum(total_revenue) AS total_revenue, avg(market_share_rank) AS avg_market_rank
    FROM typed_location GROUP BY rate_code_desc ORDER BY total_trips DESC"""
)
RATE_CODE_POPULARITY_SQL = _q(
    """SELECT rate_code_desc, day_type, trip_count AS trips, avg_fare,
        CAST(rank() OVER (PARTITION BY day_type ORDER BY trip_count DESC) AS INTEGER) AS popularity_rank
    FROM typed_location ORDER BY rate_code_desc, day_type"""
)
FARE_GAP_MATRIX_SQL = _q(
    """SELECT p.payment_method, d.distance_category, p.payment_avg_fare, d.distance_avg_fare,
        abs(p.payment_avg_fare - d.distance_avg_fare) AS fare_difference,
        CASE WHEN p.payment_avg_fare > d.distance_avg_fare THEN 'Payment Premium'
             WHEN p.payment_avg_fare < d.distance_avg_fare THEN 'Distance Premium'
             ELSE 'Similar Pricing' END AS pricing_pattern
    FROM (SELECT payment_method, avg(avg_fare) AS payment_avg_fare FROM typed_payment GROUP BY payment_method) p
    CROSS JOIN (SELECT distance_category, avg(avg_fare) AS distance_avg_fare
                FROM typed_distance GROUP BY distance_category) d
    ORDER BY fare_difference DESC"""
)
HOUR_VS_DAY_DEMAND_SQL = _q(
    f"""SELECT time_of_day_category, pickup_hour, CAST(sum(trip_count) AS BIGINT) AS hourly_trips,
        (SELECT avg(total_trips) FROM typed_daily) AS daily_trips,
        {_r(_pct("sum(trip_count)", "(SELECT avg(total_trips) FROM typed_daily)"), 2)} AS hour_vs_day_pct
    FROM typed_hourly GROUP BY time_of_day_category, pickup_hour
    ORDER BY hourly_trips DESC, time_of_day_category, pickup_hour LIMIT 15"""
)
PEAK_DEMAND_HOURS_SQL = _q(
    """SELECT 'Peak Demand Hours' AS insight_type, pickup_hour, time_of_day_category,
        CAST(sum(trip_count) AS BIGINT) AS trips, 'Increase driver availability' AS recommendation
    FROM typed_hourly GROUP BY pickup_hour, time_of_day_category
    HAVING sum(trip_count) > 1.5 * (SELECT avg(trip_count) FROM typed_hourly)
    ORDER BY trips DESC"""
)
LOW_EFFICIENCY_PERIODS_SQL = _q(
    """SELECT 'Low Efficiency Periods' AS insight_type, time_of_day_category, avg(avg_speed) AS avg_speed_mph,
        'Optimize routing algorithms' AS recommendation
    FROM typed_hourly GROUP BY time_of_day_category
    HAVING avg(avg_speed) < 0.8 * (SELECT avg(avg_speed) FROM typed_hourly)
    ORDER BY avg_speed_mph"""
)
TIP_RECOMMENDATIONS_SQL = _q(
    """SELECT 'Payment Optimization' AS insight_type, payment_method, avg(avg_tip_percentage) AS avg_tip_pct,
        CASE WHEN avg(avg_tip_percentage) > 15 THEN 'Promote this payment method'
             WHEN avg(avg_tip_percentage) < 10 THEN 'Improve tip collection'
             ELSE 'Monitor performance' END AS recommendation
    FROM typed_payment GROUP BY payment_method ORDER BY avg_tip_pct DESC"""
)
DAILY_VOLUME_BANDS_SQL = _q(
    f"""SELECT 'Daily Performance Overview' AS metric_category, pickup_date, total_trips,
        {_r("total_revenue", 2)} AS daily_revenue, {_r("revenue_per_trip", 2)} AS avg_fare,
        {_r("credit_card_percentage", 1)} AS credit_card_usage_pct,
        CASE WHEN total_trips > 300000 THEN 'High Volume' WHEN total_trips > 200000 THEN 'Medium Volume'
             ELSE 'Low Volume' END AS volume_category
    FROM daily_summary ORDER BY pickup_date DESC"""
)
WEEKLY_TRENDS_SQL = _q(
    f"""SELECT 'Weekly Trends' AS metric_category, CAST(date_trunc('week', pickup_date) AS DATE) AS week_start,
        count(*) AS days_in_week, CAST(sum(total_trips) AS BIGINT) AS weekly_trips,
        {_r("sum(total_revenue)", 2)} AS weekly_revenue, {_r("avg(revenue_per_trip)", 2)} AS avg_weekly_fare,
        {_r("avg(credit_card_percentage)", 1)} AS avg_credit_usage
    FROM daily_summary GROUP BY 2 ORDER BY week_start DESC"""
)
LOCATION_TOTALS_SQL = _q(
    f"""SELECT 'Location Performance' AS metric_category, count(*) AS total_records,
        CAST(sum(trip_count) AS BIGINT) AS total_trips, {_r("avg(avg_fare)", 2)} AS average_fare,
        {_r("sum(trip_count * avg_fare)", 2)} AS estimated_total_revenue,
        {_r("avg(avg_distance)", 2)} AS avg_distance_miles
    FROM location_analysis"""
)
RUSH_HOUR_PROFILE_SQL = _q(
    f"""SELECT 'Hourly Performance' AS metric_category, pickup_hour, CAST(sum(trip_count) AS BIGINT) AS total_trips,
        {_r("avg(avg_fare)", 2)} AS avg_hourly_fare, {_r("sum(trip_count * avg_fare)", 2)} AS estimated_revenue,
        {_r("avg(avg_distance)", 2)} AS avg_hourly_distance,
        CASE WHEN pickup_hour BETWEEN 7 AND 9 THEN 'Morning Rush'
             WHEN pickup_hour BETWEEN 17 AND 19 THEN 'Evening Rush'
             ELSE 'Regular Hours' END AS time_category
    FROM hourly_patterns GROUP BY pickup_hour ORDER BY total_trips DESC"""
)
DAY_PERIOD_DISTRIBUTION_SQL = _q(
    f"""SELECT 'Time Distribution' AS metric_category,
        CASE WHEN pickup_hour BETWEEN 6 AND 11 THEN 'Morning' WHEN pickup_hour BETWEEN 12 AND 17 THEN 'Afternoon'
             WHEN pickup_hour BETWEEN 18 AND 22 THEN 'Evening' ELSE 'Night' END AS time_period,
        CAST(sum(trip_count) AS BIGINT) AS period_trips, {_r("avg(avg_fare)", 2)} AS period_avg_fare,
        count(DISTINCT pickup_hour) AS hours_in_period
    FROM hourly_patterns GROUP BY 2 ORDER BY period_trips DESC"""
)
PAYMENT_TOTALS_SQL = _q(
    f"""SELECT 'Payment Analysis' AS metric_category, count(*) AS payment_type_records,
        CAST(sum(trip_count) AS BIGINT) AS total_trips, {_r("sum(total_revenue)", 2)} AS total_revenue,
        {_r("avg(avg_fare)", 2)} AS avg_fare_by_payment, {_r("avg(avg_tip)", 2)} AS avg_tip_amount,
        {_r("avg(avg_tip_percentage)", 1)} AS avg_tip_percentage
    FROM payment_analysis"""
)
DISTANCE_TOTALS_SQL = _q(
    f"""SELECT 'Distance Analysis' AS metric_category, count(*) AS distance_category_records,
        CAST(sum(trip_count) AS BIGINT) AS total_trips, {_r("avg(avg_distance)", 2)} AS overall_avg_distance,
        {_r("avg(avg_fare)", 2)} AS overall_avg_fare, {_r("avg(avg_fare_per_mile)", 2)} AS avg_fare_per_mile
    FROM (SELECT distance_category, time_of_day_category, count(*) AS trip_count,
                 avg(trip_distance) AS avg_distance, avg(total_amount) AS avg_fare,
                 avg(fare_per_mile) AS avg_fare_per_mile
          FROM staging GROUP BY distance_category, time_of_day_category)""",
    STAGING_CTES,
)
EXECUTIVE_SUMMARY_SQL = _q(
    f"""SELECT 'Executive Summary' AS report_type, 'NYC Yellow Taxi - February 2024' AS dataset_name,
        count(DISTINCT pickup_date) AS days_analyzed, CAST(coalesce(sum(total_trips), 0) AS BIGINT) AS total_trips,
        {_r("sum(total_revenue)", 2)} AS total_revenue, {_r("avg(revenue_per_trip)", 2)} AS avg_fare_per_trip,
        {_r("avg(credit_card_percentage)", 1)} AS avg_credit_usage,
        (SELECT pickup_hour FROM hourly_patterns GROUP BY pickup_hour
         ORDER BY sum(trip_count) DESC, pickup_hour LIMIT 1) AS peak_hour
    FROM daily_summary"""
)
DAILY_VOLATILITY_SQL = _q(
    f"""SELECT 'Performance Benchmarks' AS report_type, {_r("avg(total_trips)", 0)} AS avg_daily_trips,
        {_r("max(total_trips)", 0)} AS peak_daily_trips, {_r("min(total_trips)", 0)} AS lowest_daily_trips,
        {_r("stddev_samp(total_trips)", 0)} AS daily_trip_volatility,
        {_r("avg(total_revenue)", 2)} AS avg_daily_revenue, {_r("max(total_revenue)", 2)} AS peak_daily_revenue
    FROM daily_summary"""
)
RECENT_DAYS_SQL = _q(
    f"""SELECT pickup_date, day_type, total_trips, {_r("total_revenue", 2)} AS total_revenue,
        {_r("revenue_per_trip", 2)} AS revenue_per_trip, {_r("credit_card_percentage", 1)} AS credit_card_pct
    FROM typed_daily ORDER BY pickup_date DESC, day_type LIMIT 10"""
)
BUSIEST_HOURS_SQL = _q(
    f"""SELECT pickup_hour, time_of_day_category, CAST(sum(trip_count) AS BIGINT) AS total_trips,
        {_r("avg(avg_fare)", 2)} AS avg_fare, {_r("avg(avg_speed)", 1)} AS avg_speed_mph
    FROM typed_hourly GROUP BY pickup_hour, time_of_day_category
    ORDER BY total_trips DESC, pickup_hour, time_of_day_category LIMIT 10"""
)
PAYMENT_DIGEST_SQL = _q(
    f"""SELECT payment_method, CAST(sum(trip_count) AS BIGINT) AS total_trips,
        {_r("sum(total_revenue)", 2)} AS total_revenue, {_r("avg(avg_tip_percentage)", 1)} AS avg_tip_pct,
        {_r(_pct("sum(trip_count)", "(SELECT sum(trip_count) FROM typed_payment)"), 1)} AS market_share_pct
    FROM typed_payment GROUP BY payment_method ORDER BY total_trips DESC"""
)
DISTANCE_DIGEST_SQL = _q(
    f"""SELECT distance_category, CAST(sum(trip_count) AS BIGINT) AS total_trips,
        {_r("avg(avg_fare)", 2)} AS avg_fare, {_r("avg(avg_speed)", 1)} AS avg_speed_mph,
        {_r("avg(fare_efficiency)", 2)} AS fare_efficiency
    FROM typed_distance GROUP BY distance_category ORDER BY total_trips DESC"""
)
RATE_CODE_DIGEST_SQL = _q(
    f"""SELECT rate_code_desc, CAST(sum(trip_count) AS BIGINT) AS total_trips,
        {_r("avg(avg_fare)", 2)} AS avg_fare, {_r("avg(avg_distance)", 1)} AS avg_distance_miles
    FROM typed_location GROUP BY rate_code_desc ORDER BY total_trips DESC"""
)
DAY_TYPE_DIGEST_SQL = _q(
    f"""SELECT day_type, count(DISTINCT pickup_date) AS days_analyzed, {_r("avg(total_trips)", 0)} AS avg_daily_trips,
        {_r("avg(total_revenue)", 2)} AS avg_daily_revenue, {_r("max(total_revenue)", 2)} AS peak_daily_revenue
    FROM typed_daily GROUP BY day_type ORDER BY avg_daily_revenue DESC"""
)

# ----------------------------------------------------------------- dashboard

KPI_SUMMARY_SQL = _q(
    """SELECT CAST(coalesce(sum(total_trips), 0) AS BIGINT) AS total_trips, sum(total_revenue) AS total_revenue,
        avg(avg_fare) AS avg_fare, count(DISTINCT pickup_date) AS days_analyzed,
        max(pickup_date) AS latest_date, min(pickup_date) AS earliest_date
    FROM daily_summary"""
)
DAILY_TRENDS_SQL = _q(
    """SELECT pickup_date AS trip_date, day_type, total_trips, total_revenue, avg_fare AS avg_fare_per_trip,
        avg_distance AS avg_distance_per_trip FROM daily_summary ORDER BY trip_date"""
)
HOURLY_TRENDS_SQL = _q(
    """SELECT pickup_hour AS hour_of_day, time_of_day_category, CAST(sum(trip_count) AS BIGINT) AS total_trips,
        avg(avg_fare) AS avg_fare, avg(avg_distance) AS avg_distance
    FROM hourly_patterns GROUP BY pickup_hour, time_of_day_category ORDER BY hour_of_day"""
)
PAYMENT_MIX_SQL = _q(
    f"""SELECT payment_method, total_trips, total_fare_amount, avg_fare_per_trip,
        {_r(_pct("w_tip", "avg_fare_per_trip - w_tip"), 1)} AS avg_tip_percentage,
        {_r(_pct("total_trips", "(SELECT sum(trip_count) FROM payment_analysis)"), 2)} AS market_share_percent
    FROM (SELECT payment_method, CAST(sum(trip_count) AS BIGINT) AS total_trips,
                 sum(total_revenue) AS total_fare_amount,
                 sum(avg_fare * trip_count) / sum(trip_count) AS avg_fare_per_trip,
                 sum(avg_tip * trip_count) / sum(trip_count) AS w_tip
          FROM payment_analysis GROUP BY payment_method)
    ORDER BY market_share_percent DESC"""
)
TOP_RATE_CODES_SQL = _q(
    f"""SELECT rate_code_desc, CAST(sum(trip_count) AS BIGINT) AS total_trips, sum(total_revenue) AS total_revenue,
        sum(avg_fare * trip_count) / sum(trip_count) AS avg_fare_per_trip,
        sum(avg_distance * trip_count) / sum(trip_count) AS avg_distance_per_trip,
        {_r(_pct("sum(trip_count)", "(SELECT sum(trip_count) FROM location_analysis)"), 2)} AS market_share_percent
    FROM location_analysis GROUP BY rate_code_desc ORDER BY total_trips DESC, rate_code_desc LIMIT 10"""
)
DISTANCE_PROFILE_SQL = _q(
    """SELECT distance_category, count(*) AS total_trips, avg(total_amount) AS avg_fare_amount,
        avg(trip_distance) AS avg_trip_distance, avg(fare_per_mile) AS avg_fare_per_mile
    FROM (SELECT *, CASE WHEN trip_distance <= 2 THEN 'Short (0-2 miles)'
                         WHEN trip_distance <= 5 THEN 'Medium (2-5 miles)'
                         WHEN trip_distance <= 10 THEN 'Long (5-10 miles)'
                         ELSE 'Very Long (10+ miles)' END AS band FROM staging) s
    GROUP BY band
    ORDER BY CASE band WHEN 'Short (0-2 miles)' THEN 0 WHEN 'Medium (2-5 miles)' THEN 1
                       WHEN 'Long (5-10 miles)' THEN 2 ELSE 3 END""".replace(
        "SELECT distance_category,", "SELECT band AS distance_category,"
    ),
    STAGING_CTES,
)

# ---------------------------------------------------------------- validation

MART_ROW_COUNTS_SQL = STAGING_TO_MARTS_SQL
MART_OVERVIEW_SQL = _q(
    """SELECT 'Data Quality Summary' AS report_type,
        (SELECT count(*) FROM typed_daily) AS daily_records, (SELECT count(*) FROM typed_hourly) AS hourly_records,
        (SELECT count(*) FROM typed_payment) AS payment_records,
        (SELECT count(*) FROM typed_distance) AS distance_records,
        (SELECT count(*) FROM typed_location) AS location_records,
        CAST((SELECT sum(total_trips) FROM typed_daily) AS BIGINT) AS total_trips_processed,
        (SELECT sum(total_revenue) FROM typed_daily) AS total_revenue_analyzed"""
)
TRIP_RECONCILIATION_SQL = _q(
    """SELECT 'Data Consistency Check' AS validation_type,
        CAST((SELECT sum(total_trips) FROM daily_summary) AS BIGINT) AS daily_summary_trips,
        CAST((SELECT sum(trip_count) FROM hourly_patterns) AS BIGINT) AS hourly_patterns_trips,
        CAST((SELECT sum(trip_count) FROM payment_analysis) AS BIGINT) AS payment_analysis_trips,
        CAST((SELECT sum(trip_count) FROM distance_analysis) AS BIGINT) AS distance_analysis_trips,
        CAST((SELECT sum(trip_count) FROM location_analysis) AS BIGINT) AS location_analysis_trips"""
)
DATE_COVERAGE_SQL = _q(
    f"""SELECT 'Data Quality Summary' AS validation_type, count(DISTINCT pickup_date) AS unique_dates,
        min(pickup_date) AS earliest_date, max(pickup_date) AS latest_date,
        CAST(sum(total_trips) AS BIGINT) AS total_processed_trips,
        {_r("sum(total_revenue)", 2)} AS total_processed_revenue
    FROM daily_summary"""
)
REVENUE_RECONCILIATION_SQL = _q(
    f"""SELECT 'Revenue Validation' AS validation_type, {_r("d", 2)} AS daily_summary_revenue,
        {_r("p", 2)} AS payment_analysis_revenue, {_r("abs(d - p)", 2)} AS revenue_difference,
        CASE WHEN abs(d - p) < 1000 THEN 'PASS' ELSE 'FAIL' END AS validation_status
    FROM (SELECT (SELECT sum(total_revenue) FROM daily_summary) AS d,
                 (SELECT sum(total_revenue) FROM payment_analysis) AS p)"""
)
MART_TOTALS_SQL = _q(
    f"""SELECT 'payment_analysis' AS table_name, count(*) AS total_records,
        CAST(sum(trip_count) AS BIGINT) AS total_trips, {_r("sum(total_revenue)", 2)} AS total_revenue
    FROM payment_analysis
    UNION ALL SELECT 'distance_analysis', count(*), CAST(sum(trip_count) AS BIGINT), NULL FROM distance_analysis
    UNION ALL SELECT 'location_analysis', count(*), CAST(sum(trip_count) AS BIGINT), NULL FROM location_analysis"""
)
LOAD_SUMMARY_TEXT_SQL = _q(
    """SELECT 'Analytics Pipeline Summary' AS metric_type,
        'Total Tables: 5, Total Records: ' || (
            (SELECT count(*) FROM typed_daily) + (SELECT count(*) FROM typed_hourly)
            + (SELECT count(*) FROM typed_payment) + (SELECT count(*) FROM typed_distance)
            + (SELECT count(*) FROM typed_location))::VARCHAR
        || ', Data Period: ' || strftime(min(pickup_date), '%b %d') || ' - ' || strftime(max(pickup_date), '%b %d, %Y')
        AS summary
    FROM typed_daily"""
)
DATA_FRESHNESS_SQL = _q(
    """SELECT latest_date, CAST(date_diff('day', latest_date, DATE '2024-03-01') AS INTEGER) AS days_old,
        CASE WHEN latest_date IS NULL OR date_diff('day', latest_date, DATE '2024-03-01') > 7 THEN 'critical'
             WHEN date_diff('day', latest_date, DATE '2024-03-01') > 3 THEN 'warning' ELSE 'ok' END AS severity
    FROM (SELECT max(pickup_date) AS latest_date FROM daily_summary)"""
)
MISSING_DAYS_SQL = _q(
    """SELECT CAST(d AS DATE) AS missing_date
    FROM (SELECT min(pickup_date) AS lo, max(pickup_date) AS hi FROM daily_summary) span,
         generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS g(d)
    WHERE CAST(d AS DATE) > span.lo AND CAST(d AS DATE) < span.hi
      AND CAST(d AS DATE) NOT IN (SELECT pickup_date FROM daily_summary)
    ORDER BY missing_date"""
)
HEALTH_SCORE_SQL = _q(
    """SELECT days_old, has_issue,
        CAST(CASE WHEN has_issue THEN 3 WHEN days_old < 2 THEN 10 WHEN days_old < 5 THEN 7 ELSE 3 END AS INTEGER)
            AS health_score
    FROM (SELECT
        CAST(date_diff('day', (SELECT max(pickup_date) FROM daily_summary), DATE '2024-03-01') AS INTEGER) AS days_old,
        (
          (SELECT count(DISTINCT t) FROM (
              SELECT sum(total_trips) AS t FROM daily_summary UNION ALL SELECT sum(trip_count) FROM hourly_patterns
              UNION ALL SELECT sum(trip_count) FROM payment_analysis UNION ALL SELECT sum(trip_count) FROM distance_analysis
              UNION ALL SELECT sum(trip_count) FROM location_analysis)) > 1
          OR abs((SELECT sum(total_revenue) FROM daily_summary) - (SELECT sum(total_revenue) FROM payment_analysis)) >= 1000
          OR EXISTS (
              SELECT 1 FROM (SELECT min(pickup_date) AS lo, max(pickup_date) AS hi FROM daily_summary) span,
                   generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS g(d)
              WHERE CAST(d AS DATE) > span.lo AND CAST(d AS DATE) < span.hi
                AND CAST(d AS DATE) NOT IN (SELECT pickup_date FROM daily_summary))
        ) AS has_issue)"""
)

# ----------------------------------------------------------------- profiling

NULL_PROFILE_SQL = f"""
WITH counts AS (
    SELECT count(*) AS n,
        count(*) FILTER (WHERE VendorID IS NULL) AS c1,
        count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS c2,
        count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS c3,
        count(*) FILTER (WHERE passenger_count IS NULL OR isnan(passenger_count)) AS c4,
        count(*) FILTER (WHERE trip_distance IS NULL OR isnan(trip_distance)) AS c5,
        count(*) FILTER (WHERE RatecodeID IS NULL OR isnan(RatecodeID)) AS c6,
        count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS c7,
        count(*) FILTER (WHERE PULocationID IS NULL) AS c8,
        count(*) FILTER (WHERE DOLocationID IS NULL) AS c9,
        count(*) FILTER (WHERE payment_type IS NULL) AS c10,
        count(*) FILTER (WHERE fare_amount IS NULL OR isnan(fare_amount)) AS c11,
        count(*) FILTER (WHERE extra IS NULL OR isnan(extra)) AS c12,
        count(*) FILTER (WHERE mta_tax IS NULL OR isnan(mta_tax)) AS c13,
        count(*) FILTER (WHERE tip_amount IS NULL OR isnan(tip_amount)) AS c14,
        count(*) FILTER (WHERE tolls_amount IS NULL OR isnan(tolls_amount)) AS c15,
        count(*) FILTER (WHERE improvement_surcharge IS NULL OR isnan(improvement_surcharge)) AS c16,
        count(*) FILTER (WHERE total_amount IS NULL OR isnan(total_amount)) AS c17,
        count(*) FILTER (WHERE congestion_surcharge IS NULL OR isnan(congestion_surcharge)) AS c18,
        count(*) FILTER (WHERE Airport_fee IS NULL OR isnan(Airport_fee)) AS c19
    FROM trips_raw
),
cols(pos, column_name, data_type) AS (VALUES
    (1, 'VendorID', 'int'), (2, 'tpep_pickup_datetime', 'timestamp_ntz'),
    (3, 'tpep_dropoff_datetime', 'timestamp_ntz'), (4, 'passenger_count', 'double'),
    (5, 'trip_distance', 'double'), (6, 'RatecodeID', 'double'), (7, 'store_and_fwd_flag', 'string'),
    (8, 'PULocationID', 'int'), (9, 'DOLocationID', 'int'), (10, 'payment_type', 'bigint'),
    (11, 'fare_amount', 'double'), (12, 'extra', 'double'), (13, 'mta_tax', 'double'),
    (14, 'tip_amount', 'double'), (15, 'tolls_amount', 'double'), (16, 'improvement_surcharge', 'double'),
    (17, 'total_amount', 'double'), (18, 'congestion_surcharge', 'double'), (19, 'Airport_fee', 'double'))
SELECT column_name, data_type, n AS row_count, null_count,
    {_r(_pct("null_count", "n"), 1)} AS null_pct
FROM (SELECT cols.*, counts.n,
             [c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11, c12, c13, c14, c15, c16, c17, c18, c19][pos] AS null_count
      FROM cols, counts)
ORDER BY pos
"""
TIME_RANGE_PROFILE_SQL = """
SELECT min(tpep_pickup_datetime) AS earliest_pickup, max(tpep_pickup_datetime) AS latest_pickup,
    min(tpep_dropoff_datetime) AS earliest_dropoff, max(tpep_dropoff_datetime) AS latest_dropoff
FROM trips_raw
"""
# NaN sorts above every number in DuckDB, so "x <= largest double" keeps numbers only.
_NUMBER = "{c} <= 1.7976931348623157e308"
MEAN_PROFILE_SQL = f"""
SELECT {_r("avg(trip_distance) FILTER (WHERE " + _NUMBER.format(c="trip_distance") + ")", 2)} AS avg_trip_distance,
    {_r("avg(fare_amount) FILTER (WHERE " + _NUMBER.format(c="fare_amount") + ")", 2)} AS avg_fare_amount,
    {_r("avg(total_amount) FILTER (WHERE " + _NUMBER.format(c="total_amount") + ")", 2)} AS avg_total_amount,
    {_r("avg(passenger_count) FILTER (WHERE " + _NUMBER.format(c="passenger_count") + ")", 1)} AS avg_passenger_count
FROM trips_raw
"""
DISTINCT_PROFILE_SQL = """
SELECT count(DISTINCT PULocationID) AS unique_pickup_locations,
    count(DISTINCT DOLocationID) AS unique_dropoff_locations
FROM trips_raw
"""
TOP_VALUES_SQL = f"""
SELECT CAST(payment_type AS VARCHAR) AS value, count(*) AS value_count,
    {_r(_pct("count(*)", "(SELECT count(*) FROM trips_raw)"), 1)} AS pct
FROM trips_raw WHERE payment_type IS NOT NULL
GROUP BY payment_type ORDER BY value_count DESC, payment_type LIMIT 5
"""

# ---------------------------------------------------------------- monitoring

JOB_RUN_STATE_SQL = """
SELECT DISTINCT ON (run_id) run_id, job_name, status, started_on, completed_on, execution_time,
    error_message, attempt, observed_on
FROM job_runs ORDER BY run_id, observed_on DESC
"""
_RUN_STATE_CTE = f"run_state AS ({JOB_RUN_STATE_SQL})"
LATEST_JOB_RUNS_SQL = f"""
WITH {_RUN_STATE_CTE},
latest AS (
    SELECT DISTINCT ON (job_name) job_name, status, started_on, completed_on, execution_time, error_message
    FROM run_state ORDER BY job_name, started_on DESC, run_id DESC
)
SELECT c.job_name, coalesce(l.status, 'NO_RUNS') AS status, l.started_on, l.completed_on,
    l.execution_time, l.error_message
FROM (SELECT DISTINCT job_name FROM job_catalog) c LEFT JOIN latest l ON l.job_name = c.job_name
"""
METRIC_WINDOWS_SQL = """
SELECT metric, dimension,
    make_timestamp(CAST(floor(epoch(ts) / 300) * 300 * 1000000 AS BIGINT)) AS period_start,
    count(*) AS sample_count, sum(value) AS sum_value, avg(value) AS avg_value, max(value) AS max_value
FROM job_metrics
WHERE ts >= TIMESTAMP '2024-03-01 00:00:00' - INTERVAL 720 HOUR AND ts < TIMESTAMP '2024-03-01 00:00:00'
GROUP BY ALL
"""
THRESHOLD_ALARMS_SQL = """
WITH periods AS (
    SELECT r.rule_name, r.statistic, r.threshold, r.evaluation_periods, r.period_seconds,
        CAST(floor(epoch(m.ts) / r.period_seconds) AS BIGINT) AS idx,
        sum(m.value) AS s, avg(m.value) AS a, max(m.value) AS mx
    FROM job_metrics m JOIN alarm_rules r ON m.metric = r.metric AND m.dimension = r.dimension
    WHERE m.value IS NOT NULL
    GROUP BY ALL
),
stats AS (
    SELECT *, CASE statistic WHEN 'sum' THEN s WHEN 'avg' THEN a WHEN 'max' THEN mx END AS statistic_value
    FROM periods
),
breaching AS (SELECT * FROM stats WHERE statistic_value > threshold)
SELECT b.rule_name, make_timestamp(b.idx * b.period_seconds * 1000000) AS period_start, b.statistic_value
FROM breaching b
WHERE (SELECT count(*) FROM breaching p
       WHERE p.rule_name = b.rule_name AND p.idx BETWEEN b.idx - b.evaluation_periods + 1 AND b.idx)
      = b.evaluation_periods
"""
COST_ROLLUP_SQL = f"""
WITH week AS (
    SELECT * FROM service_costs
    WHERE usage_date >= DATE '2024-03-01' - INTERVAL 7 DAY AND usage_date < DATE '2024-03-01'
)
SELECT usage_date, service, sum(amount) AS amount, false AS is_total FROM week GROUP BY usage_date, service
UNION ALL
SELECT NULL, NULL, {_r("coalesce(sum(amount), 0)", 2)}, true FROM week
"""
COST_BY_USAGE_TYPE_SQL = """
SELECT service, usage_type, sum(amount) AS amount, count(*) AS line_items
FROM service_costs
WHERE usage_date >= DATE '2024-03-01' - INTERVAL 7 DAY AND usage_date < DATE '2024-03-01'
GROUP BY service, usage_type
"""
BUDGET_BREACHES_SQL = """
WITH daily AS (SELECT usage_date, sum(amount) AS spend FROM service_costs GROUP BY usage_date),
days AS (
    SELECT usage_date, spend, CAST(date_trunc('month', usage_date) AS DATE) AS month_start,
        sum(spend) OVER (PARTITION BY date_trunc('month', usage_date) ORDER BY usage_date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mtd
    FROM daily
),
candidates AS (
    SELECT usage_date, 'MONTHLY' AS time_unit, month_start AS period_start, mtd AS actual,
        mtd / dayofmonth(usage_date) * dayofmonth(last_day(usage_date)) AS forecast FROM days
    UNION ALL
    SELECT usage_date, 'DAILY', usage_date, spend, spend FROM days
),
fired AS (
    SELECT b.notification_name, c.period_start, c.usage_date,
        CASE WHEN b.notification_type = 'FORECASTED' THEN c.forecast ELSE c.actual END AS value
    FROM candidates c JOIN budget_notifications b ON b.time_unit = c.time_unit
    WHERE (CASE WHEN b.notification_type = 'FORECASTED' THEN c.forecast ELSE c.actual END)
          > (CASE WHEN b.threshold_type = 'PERCENTAGE' THEN b.threshold / 100.0 * b.limit_amount ELSE b.threshold END)
)
SELECT notification_name, CAST(period_start AS DATE) AS period_start, min(usage_date) AS breach_date,
    arg_min(value, usage_date) AS amount
FROM fired GROUP BY notification_name, period_start
"""
OVERALL_HEALTH_STATUS_SQL = f"""
WITH {_RUN_STATE_CTE},
latest AS (
    SELECT DISTINCT ON (job_name) job_name, status FROM run_state
    WHERE job_name IN (SELECT job_name FROM job_catalog)
    ORDER BY job_name, started_on DESC, run_id DESC
),
failed AS (
    SELECT CAST(count(*) AS INTEGER) AS n FROM latest
    WHERE job_name IN ('trips-raw-to-staging', 'trips-staging-to-marts')
      AND status IN ('FAILED', 'ERROR', 'TIMEOUT')
),
periods AS (
    SELECT floor(epoch(ts) / 300) AS p, sum(value) AS s FROM job_metrics
    WHERE metric = 'failed_tasks' AND dimension = 'trips-raw-to-staging'
      AND ts >= TIMESTAMP '2024-03-01 00:00:00' - INTERVAL 1 HOUR AND ts < TIMESTAMP '2024-03-01 00:00:00'
    GROUP BY 1
)
SELECT CASE WHEN (SELECT n FROM failed) > 0 THEN 'UNHEALTHY' ELSE 'HEALTHY' END AS overall_status,
    (SELECT n FROM failed) AS failed_jobs,
    (SELECT count(*) FROM periods WHERE s > 0) AS recent_failure_periods,
    (SELECT {_r("coalesce(sum(amount), 0)", 2)} FROM service_costs
     WHERE usage_date >= DATE '2024-03-01' - INTERVAL 7 DAY AND usage_date < DATE '2024-03-01') AS weekly_cost_usd
"""


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every query whose answer is fixed."""
    return {
        "raw_to_staging": RAW_TO_STAGING_SQL,
        "staging_to_marts": STAGING_TO_MARTS_SQL,
        "cleaning_audit": CLEANING_AUDIT_SQL,
        "rejected_trips_by_rule": REJECTED_TRIPS_BY_RULE_SQL,
        "rejects_by_day": REJECTS_BY_DAY_SQL,
        "staging_summary": STAGING_SUMMARY_SQL,
        "daily_summary": DAILY_SUMMARY_SQL,
        "hourly_patterns": HOURLY_PATTERNS_SQL,
        "distance_analysis": DISTANCE_ANALYSIS_SQL,
        "location_analysis": LOCATION_ANALYSIS_SQL,
        "load_typed_marts": LOAD_TYPED_MARTS_SQL,
        "daily_overview": DAILY_OVERVIEW_SQL,
        "day_type_revenue": DAY_TYPE_REVENUE_SQL,
        "hourly_demand": HOURLY_DEMAND_SQL,
        "peak_revenue_hours": PEAK_REVENUE_HOURS_SQL,
        "speed_by_time_of_day": SPEED_BY_TIME_OF_DAY_SQL,
        "payment_share": PAYMENT_SHARE_SQL,
        "payment_by_day_type": PAYMENT_BY_DAY_TYPE_SQL,
        "distance_share": DISTANCE_SHARE_SQL,
        "distance_by_time_of_day": DISTANCE_BY_TIME_OF_DAY_SQL,
        "rate_code_performance": RATE_CODE_PERFORMANCE_SQL,
        "rate_code_popularity": RATE_CODE_POPULARITY_SQL,
        "fare_gap_matrix": FARE_GAP_MATRIX_SQL,
        "hour_vs_day_demand": HOUR_VS_DAY_DEMAND_SQL,
        "peak_demand_hours": PEAK_DEMAND_HOURS_SQL,
        "low_efficiency_periods": LOW_EFFICIENCY_PERIODS_SQL,
        "tip_recommendations": TIP_RECOMMENDATIONS_SQL,
        "daily_volume_bands": DAILY_VOLUME_BANDS_SQL,
        "weekly_trends": WEEKLY_TRENDS_SQL,
        "location_totals": LOCATION_TOTALS_SQL,
        "rush_hour_profile": RUSH_HOUR_PROFILE_SQL,
        "day_period_distribution": DAY_PERIOD_DISTRIBUTION_SQL,
        "payment_totals": PAYMENT_TOTALS_SQL,
        "distance_totals": DISTANCE_TOTALS_SQL,
        "executive_summary": EXECUTIVE_SUMMARY_SQL,
        "daily_volatility": DAILY_VOLATILITY_SQL,
        "recent_days": RECENT_DAYS_SQL,
        "busiest_hours": BUSIEST_HOURS_SQL,
        "payment_digest": PAYMENT_DIGEST_SQL,
        "distance_digest": DISTANCE_DIGEST_SQL,
        "rate_code_digest": RATE_CODE_DIGEST_SQL,
        "day_type_digest": DAY_TYPE_DIGEST_SQL,
        "kpi_summary": KPI_SUMMARY_SQL,
        "daily_trends": DAILY_TRENDS_SQL,
        "hourly_trends": HOURLY_TRENDS_SQL,
        "payment_mix": PAYMENT_MIX_SQL,
        "top_rate_codes": TOP_RATE_CODES_SQL,
        "distance_profile": DISTANCE_PROFILE_SQL,
        "mart_row_counts": MART_ROW_COUNTS_SQL,
        "mart_overview": MART_OVERVIEW_SQL,
        "trip_reconciliation": TRIP_RECONCILIATION_SQL,
        "date_coverage": DATE_COVERAGE_SQL,
        "revenue_reconciliation": REVENUE_RECONCILIATION_SQL,
        "mart_totals": MART_TOTALS_SQL,
        "load_summary_text": LOAD_SUMMARY_TEXT_SQL,
        "data_freshness": DATA_FRESHNESS_SQL,
        "missing_days": MISSING_DAYS_SQL,
        "health_score": HEALTH_SCORE_SQL,
        "null_profile": NULL_PROFILE_SQL,
        "time_range_profile": TIME_RANGE_PROFILE_SQL,
        "mean_profile": MEAN_PROFILE_SQL,
        "distinct_profile": DISTINCT_PROFILE_SQL,
        "top_values": TOP_VALUES_SQL,
        "job_run_state": JOB_RUN_STATE_SQL,
        "latest_job_runs": LATEST_JOB_RUNS_SQL,
        "metric_windows": METRIC_WINDOWS_SQL,
        "threshold_alarms": THRESHOLD_ALARMS_SQL,
        "cost_rollup": COST_ROLLUP_SQL,
        "cost_by_usage_type": COST_BY_USAGE_TYPE_SQL,
        "budget_breaches": BUDGET_BREACHES_SQL,
        "overall_health_status": OVERALL_HEALTH_STATUS_SQL,
    }
