-- Per applicant and status: the unweighted mean over its credits of each credit's status share.
WITH statuses AS (
  SELECT list(DISTINCT s) AS all_statuses
  FROM (SELECT coalesce(STATUS, 'nan') AS s FROM bureau_balance UNION ALL SELECT 'nan')
), months AS (
  SELECT SK_ID_BUREAU, count(*) AS n FROM bureau_balance GROUP BY SK_ID_BUREAU
), per_status AS (
  SELECT b.SK_ID_BUREAU, coalesce(b.STATUS, 'nan') AS status, count(*) / any_value(m.n) AS share
  FROM bureau_balance b JOIN months m ON m.SK_ID_BUREAU = b.SK_ID_BUREAU
  GROUP BY b.SK_ID_BUREAU, coalesce(b.STATUS, 'nan')
), apps AS (
  SELECT bu.SK_ID_CURR, count(m.SK_ID_BUREAU) AS with_months
  FROM bureau bu LEFT JOIN months m ON m.SK_ID_BUREAU = bu.SK_ID_BUREAU
  GROUP BY bu.SK_ID_CURR
), pairs AS (
  SELECT SK_ID_CURR, with_months, unnest((SELECT all_statuses FROM statuses)) AS status FROM apps
), sums AS (
  SELECT bu.SK_ID_CURR, ps.status, sum(ps.share) AS total
  FROM bureau bu JOIN per_status ps ON ps.SK_ID_BUREAU = bu.SK_ID_BUREAU
  GROUP BY bu.SK_ID_CURR, ps.status
)
SELECT p.SK_ID_CURR, p.status,
       CASE WHEN p.with_months > 0 THEN coalesce(s.total, 0) / p.with_months END AS share_mean_mean
FROM pairs p LEFT JOIN sums s ON s.SK_ID_CURR = p.SK_ID_CURR AND s.status = p.status
