WITH @pending, @archive_states
SELECT * FROM archive_states
