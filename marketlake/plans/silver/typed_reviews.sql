SELECT * FROM readable_reviews
