-- uses: filled_candidates
SELECT id_mutation, code_postal, valeur_fonciere, postal_median, was_filled
FROM filled_candidates
