-- Name, age in year numbers and death status of each current patient at 2024-06-30 12:00:00.
WITH current_patients AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT *, lower(rtrim(Id, ' ')) AS patient_key,
               row_number() OVER (PARTITION BY lower(rtrim(Id, ' '))
                                  ORDER BY INCOME DESC NULLS LAST, ADDRESS DESC NULLS LAST,
                                           -- remaining ties: the greatest row in column order
                                           Id DESC NULLS LAST, BIRTHDATE DESC NULLS LAST, DEATHDATE DESC NULLS LAST,
                                           SSN DESC NULLS LAST, DRIVERS DESC NULLS LAST, PASSPORT DESC NULLS LAST,
                                           PREFIX DESC NULLS LAST, FIRST DESC NULLS LAST, MIDDLE DESC NULLS LAST,
                                           LAST DESC NULLS LAST, SUFFIX DESC NULLS LAST, MAIDEN DESC NULLS LAST,
                                           MARITAL DESC NULLS LAST, RACE DESC NULLS LAST, ETHNICITY DESC NULLS LAST,
                                           GENDER DESC NULLS LAST, BIRTHPLACE DESC NULLS LAST, ADDRESS DESC NULLS LAST,
                                           CITY DESC NULLS LAST, STATE DESC NULLS LAST, COUNTY DESC NULLS LAST,
                                           FIPS DESC NULLS LAST, ZIP DESC NULLS LAST, LAT DESC NULLS LAST,
                                           LON DESC NULLS LAST, HEALTHCARE_EXPENSES DESC NULLS LAST,
                                           HEALTHCARE_COVERAGE DESC NULLS LAST, INCOME DESC NULLS LAST) AS version_rank
        FROM patients)
    WHERE version_rank = 1
)
SELECT patient_key AS Id, FIRST || ' ' || LAST AS full_name, BIRTHDATE,
       CAST(2024 - year(BIRTHDATE) AS INTEGER) AS age, coalesce(DEATHDATE <= DATE '2024-06-30', false) AS is_deceased
FROM current_patients
