SELECT "partition", "offset", reason FROM {scorable} WHERE reason IS NOT NULL
