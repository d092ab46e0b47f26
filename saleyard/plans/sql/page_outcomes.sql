-- Every download once: as an ad, or with the reason why it is none.
-- uses: extract_ads, quarantine_ad_pages
SELECT fetch_id, id AS ad_id, 'ad' AS outcome, breed, price, age, height, sold FROM extract_ads
UNION ALL BY NAME
SELECT fetch_id, ad_id, reason AS outcome FROM quarantine_ad_pages
