SELECT * FROM train_ratings WHERE rating > 2
