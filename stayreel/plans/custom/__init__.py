"""Jobs that run user-defined Python functions or scripts. They also serve as examples for plugging in your own."""
