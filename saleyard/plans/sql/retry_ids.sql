-- uses: load_bad_ids
SELECT
    ad_id,
    seen IS TRUE AS in_seen,
    coalesce(bad.n, 0) AS n_bad_lines,
    coalesce(shells.n, 0) AS n_shell_rows,
    row_number() OVER (ORDER BY ad_id) - 1 AS pos,
    pos // 1000 * 1000 AS batch_start
FROM (SELECT ad_id, true AS seen FROM seen_ids)
FULL JOIN (
    SELECT ad_id, count(*) AS n FROM load_bad_ids WHERE ad_id IS NOT NULL GROUP BY 1
) bad USING (ad_id)
FULL JOIN (
    SELECT src_id AS ad_id, count(DISTINCT row_no) AS n FROM scraped_ads WHERE id IS NULL GROUP BY 1
) shells USING (ad_id)
WHERE ad_id NOT IN (SELECT id FROM scraped_ads WHERE id IS NOT NULL)
