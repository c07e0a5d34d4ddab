SELECT user_id, gender, age, occupation, zip_code FROM file_users
