"""Sources and sinks: input tables, feed responses, CSV folders and job output stores."""
