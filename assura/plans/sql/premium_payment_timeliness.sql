-- Days from due date to payment by month of payment and payment method.
WITH g AS (
  SELECT date_trunc('month', payment_date)::TIMESTAMP AS report_month, payment_method, count(*) AS payments,
         CAST(sum(payment_date - due_date) AS HUGEINT) AS days_sum,
         count(*) FILTER (WHERE payment_date > due_date) AS late, CAST(sum(amount) AS BIGINT) AS paid_amount
  FROM premium_history
  WHERE event_type = 'PREMIUM_PAID' AND due_date IS NOT NULL AND payment_date IS NOT NULL
  GROUP BY 1, 2)
SELECT report_month, payment_method, payments,
       sign(days_sum) * CAST((2 * abs(days_sum) * 100 + payments) // (2 * payments) AS DOUBLE) / 100 AS avg_days,
       late, paid_amount
FROM g
