WITH merged AS (
    SELECT user_id,
           CASE WHEN kept.user_id IS NULL OR delivered.gender <> '' THEN delivered.gender
                ELSE kept.gender END AS gender,
           coalesce(delivered.age, kept.age) AS age,
           coalesce(delivered.occupation, kept.occupation) AS occupation,
           coalesce(delivered.zip_code, kept.zip_code) AS zip_code,
           CASE WHEN kept.user_id IS NULL THEN 'inserted'
                WHEN delivered.user_id IS NULL THEN 'retained' END AS one_sided,
           (kept.gender, kept.age, kept.occupation, kept.zip_code) AS earlier
    FROM people kept FULL JOIN file_people delivered USING (user_id)
)
SELECT user_id, gender, age, occupation, zip_code,
       coalesce(one_sided, CASE WHEN (gender, age, occupation, zip_code) IS NOT DISTINCT FROM earlier
                                THEN 'unchanged' ELSE 'updated' END) AS action
FROM merged
