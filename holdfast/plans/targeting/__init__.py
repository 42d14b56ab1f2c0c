"""Jobs that evaluate predictions and build contact lists for the retention team."""
