"""DataFrame operators: joins, ids, star builders, checks, sessions, graphs."""
