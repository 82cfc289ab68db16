-- The complete entries of the crosswalk, and the nearest one for each unmapped label that is within two edits of any.
-- uses: unmapped_commodities
WITH entries AS (
    FROM crosswalk WHERE commodity IS NOT NULL AND crop IS NOT NULL
), folded AS (
    SELECT commodity, trim(regexp_replace(lower(strip_accents(commodity)), '[\s\p{Z}]+', ' ', 'g')) AS label
    FROM (SELECT commodity FROM entries UNION SELECT commodity FROM unmapped_commodities)
)
SELECT commodity, crop FROM entries
UNION
SELECT stray.commodity, first(known.crop ORDER BY levenshtein(stray.label, known.label), known.commodity, known.crop)
FROM (FROM folded SEMI JOIN unmapped_commodities USING (commodity)) AS stray
JOIN (FROM folded JOIN entries USING (commodity)) AS known ON levenshtein(stray.label, known.label) <= 2
GROUP BY stray.commodity
