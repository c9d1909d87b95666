SELECT decode(value) AS value FROM input_messages
