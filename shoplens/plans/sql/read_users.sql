WITH users AS (
    SELECT DISTINCT * FROM user_info
)
SELECT user_id, username, name, age, professional, gender FROM users
