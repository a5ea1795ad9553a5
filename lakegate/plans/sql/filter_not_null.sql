-- Silver rows with a modality.
WITH {silver}
SELECT * FROM silver WHERE modalidad IS NOT NULL
