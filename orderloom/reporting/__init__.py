"""The ten sales reports, and the charts, dashboard panels and overviews derived from them."""
