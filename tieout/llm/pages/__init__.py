"""Extract the main text of web pages using a graphical model over their DOM trees."""
