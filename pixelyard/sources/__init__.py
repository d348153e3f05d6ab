"""Sources and sinks: input tables, image folders, output tables, the tracking store and the model registry."""
