SELECT * FROM routes WHERE route_id <> ''
