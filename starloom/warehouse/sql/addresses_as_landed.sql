SELECT COLUMNS(lambda c: c <> 'location') FROM addresses
