"""Sources and sinks: input tables, the paginated statistics API and relational databases."""
