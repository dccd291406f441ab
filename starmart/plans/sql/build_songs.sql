-- Distinct catalog song tuples with a song id.
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_meta WHERE song_id IS NOT NULL
