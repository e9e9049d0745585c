"""Transform raw text records into dimension and fact rows."""
