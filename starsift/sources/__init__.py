"""Sources and sinks: input tables, JSON Lines landing files, labelling sheets and output tables."""
