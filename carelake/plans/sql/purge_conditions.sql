-- Every conditions row as read, flagged kept when its encounter exists.
SELECT START, STOP, PATIENT, ENCOUNTER, CODE, DESCRIPTION,
       lower(rtrim(ENCOUNTER, ' ')) IN (SELECT lower(rtrim(Id, ' ')) FROM encounters WHERE Id IS NOT NULL)
           IS TRUE AS kept
FROM conditions
