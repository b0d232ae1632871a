SELECT * FROM window_places
