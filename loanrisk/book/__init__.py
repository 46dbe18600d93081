"""The loan book and its derived datasets: the link table, wide rows and model inputs."""
