SELECT root_id, path, file_name, size_bytes FROM listed
