SELECT * FROM generation
