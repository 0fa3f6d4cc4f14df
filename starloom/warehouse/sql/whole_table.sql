SELECT * FROM rentals
