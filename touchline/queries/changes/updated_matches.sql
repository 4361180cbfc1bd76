WITH raw_matches AS $all_loads FROM $stage_matches
