-- uses: ad_measures
WITH axes AS (
    SELECT column_name, unnest([10, 50]) AS n_bins, lo, hi
    FROM (SELECT column_name, min(v) AS lo, max(v) AS hi FROM ad_measures GROUP BY ALL)
),
counts AS (
    SELECT
        column_name,
        n_bins,
        if(hi = lo, 0, least(floor(n_bins * (v - lo) / (hi - lo)), n_bins - 1))::INTEGER AS bin_no,
        count(*) AS n
    FROM ad_measures JOIN axes USING (column_name)
    GROUP BY ALL
)
SELECT
    column_name,
    n_bins,
    bin_no,
    lo + bin_no * (hi - lo) / n_bins AS bin_low,
    lo + (bin_no + 1) * (hi - lo) / n_bins AS bin_high,
    coalesce(n, 0) AS n_ads,
    (sum(n) OVER (PARTITION BY column_name, n_bins ORDER BY bin_no))::BIGINT AS n_cumulative
FROM (SELECT *, unnest(range(n_bins))::INTEGER AS bin_no FROM axes)
LEFT JOIN counts USING (column_name, n_bins, bin_no)
