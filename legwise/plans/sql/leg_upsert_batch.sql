SELECT leg_id, leg_hash, occurrence, source_file, line_no FROM typed_legs
