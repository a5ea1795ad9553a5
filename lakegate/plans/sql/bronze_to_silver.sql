-- Silver: the cleaned, deduplicated bronze rows.
WITH {silver}
SELECT * FROM silver
