WITH raw_matches AS $all_loads FROM $head_to_head
