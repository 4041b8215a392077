"""Earnings and fuel cost per trip, day, route, fleet and cab."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretally.plans import sql
from faretally.sources.tables import read_table, read_tables
from faretally.trips import cabs, daily, fleets, series


def trip_net_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute earnings net of fuel cost for each trip with non-null measures and a fuel price."""
    return series.net_per_trip(*read_tables(spark, data_dir, "trips", "fuel_lines"))


TRIP_NET_EARNINGS_SQL = f"""
SELECT trip_id, day_key, distance, earnings, price, {sql.NET_EARNINGS_EXPR} AS net_earnings
FROM {sql.DISTINCT_TRIPS} JOIN {sql.DAILY_PRICES} ON day_key = strftime(trip_day, '%Y-%m-%d')
WHERE distance IS NOT NULL AND earnings IS NOT NULL
"""


def daily_net_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restatements of daily net earnings from late-arriving trips and price corrections."""
    return daily.restatements(*read_tables(spark, data_dir, "trip_lines", "fuel_lines"))


DAILY_NET_RESTATEMENTS_SQL = f"""
WITH arrivals AS (
    SELECT *, {sql.trunc_to_month("arrived_at")} AS arrived_in
    FROM (FROM {sql.TRIP_ROWS} UNION ALL BY NAME FROM {sql.FUEL_ROWS})),
stated AS (
    SELECT day_key, arrival_month, count(distance) AS trip_count, {sql.TOTALS_EXPR},
           arg_max(price, line_id) FILTER (price IS NOT NULL) AS price
    FROM (SELECT DISTINCT day_key, arrived_in AS arrival_month FROM arrivals)
    JOIN arrivals USING (day_key) WHERE arrived_in <= arrival_month GROUP BY ALL)
SELECT day_key, arrival_month,
       row_number() OVER (PARTITION BY day_key ORDER BY arrival_month)::INT AS revision,
       trip_count, distance, earnings, price, {sql.NET_EARNINGS_EXPR} AS net_earnings
FROM stated WHERE trip_count > 0 AND price IS NOT NULL
"""


def daily_net_calendar_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net earnings with day keys parsed as dates."""
    return daily.net_by_calendar_date(
        *read_tables(spark, data_dir, "trip_lines", "fuel_lines")
    )


DAILY_NET_CALENDAR_DATES_SQL = f"""
SELECT *, {sql.NET_EARNINGS_EXPR} AS net_earnings
FROM (SELECT {sql.CALENDAR_DATE_EXPR} AS trip_day, count(*) AS trip_count, {sql.TOTALS_EXPR}
      FROM {sql.TRIP_ROWS} GROUP BY ALL)
JOIN (SELECT {sql.CALENDAR_DATE_EXPR} AS trip_day, arg_max(price, line_id) AS price
      FROM {sql.FUEL_ROWS} GROUP BY ALL) USING (trip_day)
"""


def daily_net_carried_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net earnings, forward-filling prices over gaps like weekends and holidays."""
    return series.net_with_carried_price(
        *read_tables(spark, data_dir, "trips", "fuel_lines")
    )


DAILY_NET_CARRIED_PRICE_SQL = f"""
SELECT *, {sql.NET_EARNINGS_EXPR} AS net_earnings
FROM (SELECT trip_day, {sql.TOTALS_EXPR} FROM {sql.VALID_TRIPS} GROUP BY ALL)
ASOF LEFT JOIN {sql.FINITE_DATE_PRICES} ON trip_day >= price_day
"""


def daily_net_by_price_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net earnings for each of the four fuel price areas."""
    return daily.net_by_price_area(
        *read_tables(spark, data_dir, "trip_lines", "fuel_lines")
    )


DAILY_NET_BY_PRICE_AREA_SQL = f"""
WITH cells AS (
    SELECT line_id, {sql.extract_field(0)} AS day_key, price_field,
           {sql.to_double("string_split(line, ',')[price_field + 1]")} AS price
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS price_field FROM fuel_lines))
SELECT day_key, price_field, price, {sql.NET_EARNINGS_EXPR} AS net_earnings
FROM cells JOIN {sql.DAILY_TOTALS} USING (day_key) WHERE price IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY day_key, price_field)
"""


def daily_totals_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series with a 7-day moving average, 7-day lag and YTD total."""
    return series.compute_daily_trend(read_table(spark, data_dir, "trips"))


DAILY_TOTALS_TREND_SQL = f"""
WITH totals AS (
    SELECT trip_day AS d, count(*) AS n, sum(earnings) AS e FROM {sql.VALID_TRIPS} GROUP BY ALL),
dates AS (
    SELECT DISTINCT
        unnest(generate_series({sql.trunc_to_month("d")}, last_day(d), INTERVAL 1 DAY))::DATE AS trip_day
    FROM totals)
SELECT trip_day, sum(if(d = trip_day, n, 0))::BIGINT AS trip_count,
       sum(if(d = trip_day, e, 0)) AS earnings,
       sum(if(d > trip_day - 7, e, 0)) / 7 AS earnings_avg_7d,
       sum(if(d = trip_day - 7, e, 0)) AS earnings_week_before,
       sum(if(year(d) = year(trip_day), e, 0)) AS earnings_year_to_date
FROM dates LEFT JOIN totals ON d <= trip_day GROUP BY trip_day
"""


def daily_earnings_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and outlier totals of trip earnings per day."""
    return daily.compute_earnings_quartiles(read_table(spark, data_dir, "trip_lines"))


DAILY_EARNINGS_QUANTILES_SQL = f"""
WITH days AS (
    SELECT day_key, count(*) AS n, list(earnings ORDER BY earnings) AS amounts
    FROM {sql.TRIP_ROWS} WHERE isfinite(earnings) GROUP BY ALL),
quartiles AS (
    SELECT *, amounts[(n + 3) // 4] AS p25, amounts[(n + 1) // 2] AS p50,
           amounts[(3 * n + 3) // 4] AS p75
    FROM days)
SELECT day_key, n AS trip_count, p25 AS earnings_p25, p50 AS earnings_p50, p75 AS earnings_p75,
       len(outliers) AS outlier_count, coalesce(list_sum(outliers), 0) AS outlier_earnings
FROM (SELECT *, [e FOR e IN amounts IF e > p75 + 3 * (p75 - p25) + 1e-6] AS outliers FROM quartiles)
"""


def monthly_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five routes by trip count per month, including ties."""
    return series.top_routes(read_table(spark, data_dir, "trips"))


MONTHLY_TOP_ROUTES_SQL = f"""
SELECT month_start, pickup_zone, dropoff_zone,
       rank() OVER (PARTITION BY month_start ORDER BY count(*) DESC)::INT AS pos,
       count(*) AS trip_count, {sql.TOTALS_EXPR}
FROM (SELECT *, {sql.trunc_to_month("trip_day")} AS month_start FROM {sql.VALID_TRIPS})
WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
GROUP BY month_start, pickup_zone, dropoff_zone QUALIFY pos <= 5
"""


def fleet_net_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up earnings, fuel cost and net by fleet and month, with subtotals and a grand total."""
    return fleets.net_rollup(
        *read_tables(spark, data_dir, "trips", "cabs", "fuel_lines")
    )


FLEET_NET_ROLLUP_SQL = f"""
WITH priced AS (
    SELECT fleet_id, {sql.trunc_to_month("trip_day")} AS month_start, earnings AS earned,
           price * (distance / 21.3) AS cost
    FROM {sql.VALID_TRIPS} JOIN {sql.FINITE_DATE_PRICES} ON price_day = trip_day
    LEFT JOIN cabs USING (cab_id))
SELECT CASE grouping(fleet_id, month_start)
           WHEN 0 THEN 'fleet_month' WHEN 1 THEN 'fleet' ELSE 'total' END AS grain,
       fleet_id, month_start, count(*) AS trip_count, sum(earned) AS earnings,
       sum(cost) AS fuel_cost, sum(earned) - sum(cost) AS net_earnings
FROM priced GROUP BY ROLLUP (fleet_id, month_start) HAVING count(*) > 0
"""


def best_and_worst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's top five and bottom five days by net earnings."""
    return fleets.best_and_worst_days(
        *read_tables(spark, data_dir, "trip_lines", "fuel_lines")
    )


BEST_AND_WORST_DAYS_SQL = f"""
WITH nets AS (
    SELECT fleet_id, day_key, {sql.NET_EARNINGS_EXPR} AS net_earnings, unnest(['best', 'worst']) AS side
    FROM (SELECT fleet_id, day_key, {sql.TOTALS_EXPR} FROM {sql.TRIP_ROWS} GROUP BY ALL)
    JOIN {sql.DAILY_PRICES} USING (day_key))
SELECT fleet_id, side,
       row_number() OVER (
           PARTITION BY fleet_id, side
           ORDER BY if(side = 'best', -1, 1) * round(net_earnings, 4), day_key)::INT AS pos,
       day_key, net_earnings
FROM nets WHERE fleet_id IS NOT NULL AND isfinite(net_earnings) QUALIFY pos <= 5
"""


def cab_monthly_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net earnings per cab using its fuel economy and its station's prices."""
    return cabs.compute_monthly_net(
        *read_tables(spark, data_dir, "trips", "cabs", "fuel_quotes")
    )


CAB_MONTHLY_NET_SQL = f"""
WITH prices AS (SELECT station_id AS station, business_day, price FROM {sql.STATION_PRICES}),
priced AS (
    SELECT cab_id, trip_day, if(price IS NULL, NULL, earnings) AS earned,
           price * (distance / if(isfinite(distance_per_unit) AND distance_per_unit > 0,
                                  distance_per_unit, 21.3)) AS cost
    FROM {sql.VALID_TRIPS} JOIN cabs USING (cab_id)
    ASOF LEFT JOIN prices ON station_id = station AND trip_day >= business_day)
SELECT cab_id, {sql.trunc_to_month("trip_day")} AS month_start, count(*) AS trip_count,
       count(cost) AS priced_trips, sum(earned) AS earnings, sum(cost) AS fuel_cost,
       sum(earned) - sum(cost) AS net_earnings
FROM priced GROUP BY ALL
"""


def cab_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each cab's trips into shifts and sum distance and earnings per shift."""
    return cabs.shifts(read_table(spark, data_dir, "trips"))


CAB_SHIFTS_SQL = f"""
WITH marked AS (
    SELECT *, pickup_at > INTERVAL 2 HOUR + max(dropoff_at) OVER (
        PARTITION BY cab_id ORDER BY pickup_at, trip_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
    FROM {sql.VALID_TRIPS} WHERE cab_id IS NOT NULL AND pickup_at <= dropoff_at),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY cab_id ORDER BY pickup_at) AS shift
    FROM marked)
SELECT cab_id, min(pickup_at) AS shift_start, max(dropoff_at) AS shift_end,
       count(*) AS trip_count, {sql.TOTALS_EXPR}
FROM numbered GROUP BY cab_id, shift
"""
