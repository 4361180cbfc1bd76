WITH raw_matches AS $all_loads FROM $referee_stats
