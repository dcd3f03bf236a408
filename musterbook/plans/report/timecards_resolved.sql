-- uses: flat_cards
SELECT * EXCLUDE (punches)
FROM flat_cards
WHERE fecha BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
