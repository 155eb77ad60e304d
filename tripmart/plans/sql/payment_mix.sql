SELECT month_start, payment_type, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS month_share,
       count(*) FILTER (total_amount < 0) AS reversals,
       sum(total_amount::DECIMAL(28, 2))::DOUBLE AS total_sum,
       sum(tip_amount::DECIMAL(28, 2) * 100) FILTER (fare_amount > 0 AND tip_amount >= 0)
           / sum(fare_amount::DECIMAL(28, 2) * 100) FILTER (fare_amount > 0 AND tip_amount >= 0)
           AS tip_rate
FROM (SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS month_start, * FROM trips)
GROUP BY month_start, payment_type
