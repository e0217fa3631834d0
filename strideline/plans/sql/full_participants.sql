SELECT * FROM full_participants
