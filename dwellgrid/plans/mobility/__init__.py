"""The mobility job: from pings to hourly locations, cell counts and the attractiveness index."""
