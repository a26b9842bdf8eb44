-- Each renewal's premium against the premium of the policy's earliest issue event.
WITH iss AS (
  SELECT policy_number, annual_premium AS issue_premium FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY event_timestamp, event_id) AS rn
    FROM policy_history WHERE event_type = 'POLICY_ISSUED') t WHERE rn = 1)
SELECT r.event_id, r.policy_number, i.issue_premium, r.annual_premium AS renewal_premium,
       CASE WHEN i.issue_premium = 0 THEN NULL
            ELSE sign(r.annual_premium - i.issue_premium) * sign(i.issue_premium)
                 * CAST((2 * abs(CAST(r.annual_premium - i.issue_premium AS HUGEINT)) * 10000 + abs(i.issue_premium))
                        // (2 * abs(i.issue_premium)) AS DOUBLE) / 100 END AS change_pct
FROM policy_history r JOIN iss i ON r.policy_number = i.policy_number
WHERE r.event_type = 'POLICY_RENEWED'
