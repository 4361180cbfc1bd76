WITH raw_matches AS $all_loads FROM $standings
