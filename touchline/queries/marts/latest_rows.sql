SELECT * EXCLUDE (seniority) FROM $ranked_rows WHERE seniority = 1
