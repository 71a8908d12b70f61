"""DataFrame-to-DataFrame operators over bars, requests and provider feeds."""
