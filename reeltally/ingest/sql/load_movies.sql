SELECT movie_id, title, genres FROM file_movies
