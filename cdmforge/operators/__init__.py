"""DataFrame operators: code lookups, terminology maps, interval and event joins, numbering."""
