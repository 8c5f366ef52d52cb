SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality, file_date
FROM constructors
