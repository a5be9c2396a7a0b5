-- A resumed refresh ends with the same rows per table and module as an uninterrupted one.
{{full_refresh}}
