WITH months AS (
    SELECT DISTINCT customer_id, date_trunc('month', created_time)::DATE AS month,
           date_trunc('month', min(created_time) OVER (PARTITION BY customer_id))::DATE
               AS cohort_month
    FROM latest
    WHERE NOT canceled AND customer_id IS NOT NULL AND created_time IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM months GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
       count(*) AS active_customers, cohort_size, count(*) / cohort_size AS retention
FROM months
JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
