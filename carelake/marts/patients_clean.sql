-- uses: admitted_patients
SELECT patient_id,
    array_to_string(list_transform(string_split(trim(first_name, ' '), ' '),
        lambda word: upper(word[1]) || lower(word[2:])), ' ') AS first_name,
    array_to_string(list_transform(string_split(trim(last_name, ' '), ' '),
        lambda word: upper(word[1]) || lower(word[2:])), ' ') AS last_name,
    age, gender, city, state,
    100::DOUBLE AS data_quality_score, DATE '2025-01-01' AS processed_date
FROM admitted_patients
