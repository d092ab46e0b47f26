-- uses: page_lines
SELECT fetch_id, ad_id, search_key, reason FROM page_lines WHERE reason IS NOT NULL
