-- Latest consent record per learner and object.
SELECT user_id, object_id, object_type, consumer_id, coalesce(lower(status) = 'active', false) AS consented,
       strftime(last_updated_on, '%d/%m/%Y') AS consent_date
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, object_id
                                   ORDER BY last_updated_on DESC NULLS LAST, consumer_id DESC) AS rn
      FROM user_consents) WHERE rn = 1
